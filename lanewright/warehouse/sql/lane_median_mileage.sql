SELECT lane_id, labels.lane, lane_median_mileage, count(*) AS lane_nonzero_mileage_count
FROM stage_loads JOIN enrich_loads USING (load_id) LEFT JOIN build_dim_lane AS labels USING (lane_id)
WHERE NOT load_was_cancelled AND mileage > 0
GROUP BY ALL
