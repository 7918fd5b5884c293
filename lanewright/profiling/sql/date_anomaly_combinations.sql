SELECT *, (100 * row_count / (SELECT count(*) FROM raw_loads))::DECIMAL(18,10)::DECIMAL(5,2) AS row_pct
FROM (
    SELECT * EXCLUDE (faulty), count(*) AS row_count
    FROM (SELECT *, greatest(*COLUMNS(*)) AS faulty FROM date_rule_outcomes)
    WHERE faulty
    GROUP BY ALL
)
