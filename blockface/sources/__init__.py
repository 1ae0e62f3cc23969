"""Readers and writers: Parquet tables, raw CSV lines and the text report."""
