SELECT file_id,
    count(line_no) AS records,
    count(*) FILTER (fault = 'structure') AS bad_structure,
    count(*) FILTER (fault = 'value') AS bad_values,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
    first_bad_line IS NULL AS accepted,
    if(accepted, records, 0) AS rows_loaded
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN export_records USING (file_id)
GROUP BY file_id
