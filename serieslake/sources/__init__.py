"""Readers of raw tables, topic records, landing writers and incremental ingest."""
