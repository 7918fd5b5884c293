-- The loads of the fact with all staged and enriched columns, imputed mileage and the lane's label.
SELECT * REPLACE (mileage_final AS mileage, min(lane) OVER (PARTITION BY lane_id) AS lane),
    load_was_cancelled IS FALSE AS is_delivered,
    if(pickup_state = delivery_state, 'intrastate', 'interstate') AS lane_type
FROM stage_loads JOIN flag_staged_loads USING (load_id) JOIN enrich_loads USING (load_id)
WHERE NOT exclude_from_fact_flag
