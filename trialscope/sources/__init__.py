"""Readers and writers: Parquet tables, delimited text, landed lines, ZIP archives, the catalog."""
