"""Readers: Parquet tables in a folder, landed feed files, the feed service."""
