WITH kept AS (
    SELECT * EXCLUDE (
        id, place, dup_id_copies, pickup_city, pickup_state, delivery_city, delivery_state, lane_format_invalid_flag
    ) REPLACE (id AS load_id)
    FROM ranked_copies
    WHERE place = 1 AND id <> ''
),
winners AS (
    SELECT DISTINCT ON (trim(load_id, ' ')) * EXCLUDE (exported_at) REPLACE (trim(load_id, ' ') AS load_id)
    FROM load_updates
    WHERE trim(load_id, ' ') <> ''
    ORDER BY changed_at DESC, update_id DESC
)
SELECT *, 'kept' AS origin FROM kept ANTI JOIN winners USING (load_id)
UNION ALL BY NAME
SELECT *, if(load_id IN (SELECT load_id FROM kept), 'updated', 'inserted') AS origin FROM winners
