SELECT file_id,
    count(*) FILTER (fault IS NULL) AS rows_loaded,
    count(fault) AS rows_rejected,
    sum(n[8]) FILTER (fault IS NULL) AS total_book_price,
    max(t[7]) FILTER (fault IS NULL) AS last_delivery
FROM export_records
GROUP BY file_id
