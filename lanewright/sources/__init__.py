"""Sources and sinks: Parquet tables, CSV exports, relational databases and shared scratch space."""
