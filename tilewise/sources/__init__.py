"""Readers and writers for raw text files, Parquet tables, CSV reports and incremental tables."""
