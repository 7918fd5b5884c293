SELECT count(*) AS total_rows,
    count(*) - count(DISTINCT r) AS surplus_rows,
    count(*) - count(DISTINCT [r.load_id]) AS surplus_ids,
    count(*) FILTER (same_id > 1) AS rows_with_repeated_id,
    count(*) FILTER (same_id > 1 AND same_row = 1) = 0 AS all_copies_have_twin
FROM (
    SELECT r, count(*) OVER (PARTITION BY load_id) AS same_id, count(*) OVER (PARTITION BY r) AS same_row
    FROM raw_loads AS r
)
