"""Readers and writers: Parquet tables, delimited text, line files, adjacency lists, catalog tables."""
