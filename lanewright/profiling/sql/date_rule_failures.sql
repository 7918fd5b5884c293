WITH outcomes AS (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM date_rule_outcomes)
SELECT *,
    (100 * failures / (SELECT nullif(count(*), 0) FROM raw_loads))::DECIMAL(18,10)::DECIMAL(5,2) AS failure_pct
FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM outcomes) ON COLUMNS(*) INTO NAME rule VALUE failures)
