-- The ingested records in the shape of the raw table.
SELECT * EXCLUDE (file_id) FROM ingest_load_export
