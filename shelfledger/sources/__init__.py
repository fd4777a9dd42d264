"""Readers and writers: delivered tables, the raw landing table, market files."""
