"""Readers and writers: stored tables, CSV files, the listing topic and the raw zone."""
