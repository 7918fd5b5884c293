-- The merged loads in the shape of the raw table.
SELECT * EXCLUDE (origin, update_id, changed_at) FROM merge_load_updates
