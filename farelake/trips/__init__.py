"""The taxi trip data model: schema, data quality rules and data sources."""
