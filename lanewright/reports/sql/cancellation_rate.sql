SELECT count(*) AS total_loads, count(*) FILTER (load_was_cancelled) AS cancelled_loads,
    100 * cancelled_loads / nullif(total_loads, 0) AS cancelled_pct
FROM usable_loads
