"""Incremental updates to stored tables from edits and new batches."""
