"""Readers that parse raw tables, ingested API responses and snapshots into typed rows."""
