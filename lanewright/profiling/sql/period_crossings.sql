SELECT count(*) AS rows_with_dates,
    count(*) FILTER (month(pickup_date) <> month(delivery_date)) AS different_month,
    count(*) FILTER (year(pickup_date) <> year(delivery_date)) AS different_year,
    count(*) FILTER (month(pickup_date) <> month(delivery_date) AND year(pickup_date) <> year(delivery_date))
        AS different_both,
    (100 * different_month / nullif(rows_with_dates, 0))::DECIMAL(18,10)::DECIMAL(5,2) AS different_month_pct,
    (100 * different_year / nullif(rows_with_dates, 0))::DECIMAL(18,10)::DECIMAL(5,2) AS different_year_pct,
    (100 * different_both / nullif(rows_with_dates, 0))::DECIMAL(18,10)::DECIMAL(5,2) AS different_both_pct
FROM raw_loads
WHERE pickup_date IS NOT NULL AND delivery_date IS NOT NULL
