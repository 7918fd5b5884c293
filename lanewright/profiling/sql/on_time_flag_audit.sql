SELECT audit, count(mismatch) AS evaluable, count(*) FILTER (mismatch) AS mismatches,
    (100 * mismatches / nullif(evaluable, 0))::DECIMAL(18,10)::DECIMAL(4,1) AS mismatch_pct
FROM (VALUES ('pickup_time'), ('delivery_time'), ('pickup_day'), ('delivery_day'), ('overall')) AS audits(audit)
LEFT JOIN on_time_verdicts USING (audit)
GROUP BY audit
