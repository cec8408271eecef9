"""Ingest, profile, maintain and query a lake of taxi trips with PySpark."""

__version__ = "0.1.0"
