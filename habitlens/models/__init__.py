"""Scores, segments and projections, trained with Spark ML or computed as aggregates."""
