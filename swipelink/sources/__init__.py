"""Parquet I/O for the input logs and output tables, on any Hadoop-compatible file system."""
