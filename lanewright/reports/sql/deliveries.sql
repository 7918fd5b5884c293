-- The delivered loads that have a delivery date, with its day and the first day of its month.
SELECT *, delivery_date::DATE AS day, date_trunc('month', delivery_date)::DATE AS start
FROM usable_loads
WHERE is_delivered AND delivery_date IS NOT NULL
