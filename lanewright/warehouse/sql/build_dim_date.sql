WITH milestones AS (
    SELECT unnest([quote_date, book_date, source_date, pickup_date, delivery_date])::DATE AS day FROM usable_loads
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date_day FROM milestones)
SELECT date_day, year(date_day)::INT AS year, month(date_day)::INT AS month,
    strftime(date_day, '%Y-%m') AS year_month, dayofweek(date_day)::INT AS day_of_week
FROM days
