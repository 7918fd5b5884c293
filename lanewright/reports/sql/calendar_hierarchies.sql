WITH dates AS (
    SELECT unnest(['quote_date', 'book_date', 'source_date', 'pickup_date']) AS date_role,
        unnest([quote_date, book_date, source_date, pickup_date])::DATE AS d
    FROM usable_loads
    UNION ALL SELECT 'date_day', date_day FROM build_dim_date
),
days AS (
    SELECT date_role,
        unnest(generate_series(make_date(year(min(d)), 1, 1), make_date(year(max(d)), 12, 31), INTERVAL 1 DAY)) AS d
    FROM dates
    GROUP BY date_role
)
SELECT date_role, d::DATE AS calendar_date, year(d)::INT AS year, quarter(d)::INT AS quarter_no,
    'Qtr ' || quarter_no AS quarter_label, month(d)::INT AS month_no,
    ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro', 'novembro',
        'dezembro'][month_no] AS month_name,
    day(d)::INT AS day
FROM days
