SELECT reason, count(*) AS loads_excluded
FROM (SELECT unnest(fact_exclusion_reasons) AS reason FROM enrich_loads)
GROUP BY ALL
UNION ALL
SELECT 'any reason (distinct loads)', (SELECT count(*) FROM stage_loads) - (SELECT count(*) FROM usable_loads)
