WITH keyed AS (
    SELECT *,
        list_transform(
            [shipper_name, carrier_name, equipment_type, pickup_city, pickup_state, delivery_city, delivery_state],
            lambda part: coalesce(strlen(part) || ':' || part, 'null')
        ) AS parts,
        (NOT load_was_cancelled AND mileage = 0) IS TRUE AS needs_mileage,
        median(CASE WHEN NOT load_was_cancelled AND mileage > 0 THEN mileage::DECIMAL(24,4) END)
            OVER (PARTITION BY pickup_city, pickup_state, delivery_city, delivery_state) AS middle
    FROM stage_loads
)
SELECT load_id,
    md5(parts[1]) AS shipper_id,
    md5(parts[2]) AS carrier_id,
    md5(parts[3]) AS equipment_id,
    md5(array_to_string(parts[4:7], '|')) AS lane_id,
    mileage AS mileage_raw,
    round(middle, 2)::DECIMAL(18,2) AS lane_median_mileage,
    if(needs_mileage AND middle IS NOT NULL, lane_median_mileage, mileage) AS mileage_final,
    needs_mileage AND middle IS NOT NULL AS mileage_imputed_flag,
    needs_mileage AND middle IS NULL AS mileage_unresolved_flag,
    if(pickup_date > delivery_date, ['pickup_after_delivery'], [])
        || if(lane_format_invalid_flag, ['lane_format_invalid'], []) AS fact_exclusion_reasons,
    len(fact_exclusion_reasons) > 0 AS exclude_from_fact_flag
FROM keyed
