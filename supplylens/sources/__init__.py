"""Source tables: declared schemas, typed Parquet and catalog access, CSV ingest and sinks."""
