"""Readers and writers: raw log lines, set files, parquet tables."""
