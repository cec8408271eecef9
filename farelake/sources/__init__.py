"""Readers and writers for folders, Parquet footers, CSV and JSON, with safe table publishing."""
