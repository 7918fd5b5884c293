WITH roles AS (
    UNPIVOT (SELECT COLUMNS('^[a-z]+_date$')::DATE FROM usable_loads WHERE is_delivered)
    ON COLUMNS(*) INTO NAME date_role VALUE date_day
)
SELECT date_role, year_month, count(*) AS delivered_loads FROM roles JOIN build_dim_date USING (date_day) GROUP BY ALL
