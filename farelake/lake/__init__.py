"""Jobs that write and maintain the lake: ingest, rebuild, compaction, rollups, caching and export."""
