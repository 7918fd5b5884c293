SELECT column_name, value, count(*) AS row_count
FROM raw_cells
WHERE data_type <> 'timestamp' AND NOT starts_with(column_name, 'has_')
    AND column_name NOT IN ('load_id', 'book_price', 'source_price', 'pnl', 'mileage')
GROUP BY ALL
