"""Readers and writers: declared-schema tables, log text, history and report CSV, Parquet outputs."""
