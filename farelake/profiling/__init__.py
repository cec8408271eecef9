"""Data profiling before and after ingestion: file volumes, schema drift, storage layout and row-level quality."""
