-- Every raw row with its trimmed id and its parsed lane.
SELECT *,
    trim(load_id, ' ') AS id,
    trim(split_part(split_part(lane, ' -> ', 1), ',', 1), ' ') AS pickup_city,
    upper(trim(split_part(split_part(lane, ' -> ', 1), ',', 2), ' ')) AS pickup_state,
    trim(split_part(split_part(lane, ' -> ', 2), ',', 1), ' ') AS delivery_city,
    upper(trim(split_part(split_part(lane, ' -> ', 2), ',', 2), ' ')) AS delivery_state,
    regexp_full_match(
        pickup_city || ',' || pickup_state || ',' || delivery_city || ',' || delivery_state,
        '[^0-9,]+,[A-Z]{2},[^0-9,]+,[A-Z]{2}'
    ) IS NOT TRUE AS lane_format_invalid_flag
FROM raw_loads
