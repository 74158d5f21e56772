"""Streaming queries that incrementally update stored tables.

Late rows are not dropped, so the final results match a batch job over the same input.
"""
