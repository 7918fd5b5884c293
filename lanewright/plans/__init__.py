"""Multi-step jobs that write tables: ingest, publish, merge, refresh and explore."""
