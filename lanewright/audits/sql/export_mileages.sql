-- Each soundly built record's text with its lane, and its mileage and status read leniently.
SELECT line, f[2] AS lane, mileage, load_was_cancelled
FROM export_fields JOIN coerce_export_values USING (file_id, line_no)
