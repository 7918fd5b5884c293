SELECT * EXCLUDE (id, place, has_mobile_app_tracking_1) REPLACE (
        id AS load_id,
        trim(lane, ' ') AS lane,
        nullif(trim(equipment_type, ' '), '') AS equipment_type,
        nullif(trim(sourcing_channel, ' '), '') AS sourcing_channel,
        trim(carrier_name, ' ') AS carrier_name,
        trim(shipper_name, ' ') AS shipper_name
    ),
    dup_id_copies > 1 AS dup_id_flag
FROM ranked_copies
WHERE place = 1 AND id <> ''
