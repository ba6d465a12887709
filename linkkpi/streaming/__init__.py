"""Checkpointed streaming ingest of delivered files."""
