"""Batch jobs. Each writes to a store and can safely be interrupted and rerun at any point."""
