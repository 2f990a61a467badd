"""Readers and writers for delivery files, Parquet directories, published table sets and GTFS files."""
