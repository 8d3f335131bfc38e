"""Readers for log directories, Parquet datasets and streams."""
