WITH primary_keys(relation, column_name, keys) AS (
    SELECT 'stg_loads', 'load_id', list(load_id) FROM stage_loads
    UNION ALL SELECT 'int_loads_unique', 'load_id', list(load_id) FROM enrich_loads
    UNION ALL SELECT 'fact_load', 'load_id', list(load_id) FROM build_fact_load
    UNION ALL SELECT 'dim_lane', 'lane_id', list(lane_id) FROM build_dim_lane
    UNION ALL SELECT 'dim_date', 'date_day', list(date_day::VARCHAR) FROM build_dim_date
    UNION ALL SELECT 'dim_' || dimension, dimension || '_id', list(member_id) FILTER (m.dimension IS NOT NULL)
        FROM (VALUES ('shipper'), ('carrier'), ('equipment')) AS d(dimension)
        LEFT JOIN build_name_dimensions AS m USING (dimension)
        GROUP BY dimension
),
key_counts AS (
    SELECT relation, key, count(*) AS n FROM (SELECT relation, unnest(keys) AS key FROM primary_keys) GROUP BY ALL
),
fact_nulls AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('^((shipper|carrier|lane)_id|[a-z]+_date|(book|source)_price|pnl|mileage)$'))
        FROM build_fact_load
    ) ON COLUMNS(*)
),
counts(relation, column_name, check_type, severity, violations) AS (
    SELECT relation, column_name, 'unique', 'error', count(key) FILTER (n > 1)
        FROM primary_keys LEFT JOIN key_counts USING (relation) GROUP BY ALL
    UNION ALL SELECT relation, column_name, 'not_null', 'error', coalesce(len(keys) - list_count(keys), 0)
        FROM primary_keys
    UNION ALL SELECT 'dim_lane', 'lane', 'not_null', 'error', count(*) - count(lane) FROM build_dim_lane
    UNION ALL SELECT 'fact_load', name, 'not_null', if(ends_with(name, '_id'), 'error', 'warn'), value FROM fact_nulls
    UNION ALL SELECT 'fact_load', 'shipper_id', 'relationship', 'error', count(*)
        FROM build_fact_load ANTI JOIN key_counts ON relation = 'dim_shipper' AND key = shipper_id
    UNION ALL SELECT 'fact_load', 'carrier_id', 'relationship', 'error', count(*)
        FROM build_fact_load ANTI JOIN key_counts ON relation = 'dim_carrier' AND key = carrier_id
    UNION ALL SELECT 'fact_load', 'lane_id', 'relationship', 'error', count(*)
        FROM build_fact_load ANTI JOIN key_counts ON relation = 'dim_lane' AND key = lane_id
    UNION ALL SELECT 'fact_load', 'equipment_id', 'relationship', 'warn', count(*)
        FROM build_fact_load ANTI JOIN key_counts ON relation = 'dim_equipment' AND key = equipment_id
    UNION ALL SELECT 'dim_lane', 'lane_type', 'accepted_values', 'error', count(DISTINCT lane_type)
        FROM build_dim_lane WHERE lane_type NOT IN ('intrastate', 'interstate')
    UNION ALL SELECT 'stg_loads', 'has_mobile_app_tracking', 'accepted_values', 'warn', least(count(*), 1)
        FROM stage_loads WHERE has_mobile_app_tracking
    UNION ALL SELECT 'raw_loads', 'has_mobile_app_tracking_1', 'accepted_values', 'warn', least(count(*), 1)
        FROM raw_loads WHERE has_mobile_app_tracking_1
    UNION ALL SELECT 'fact_load', 'book_price', 'accepted_range', 'warn', count(*)
        FROM build_fact_load WHERE book_price < 0
)
SELECT *, if(violations = 0, 'pass', severity) AS status FROM counts
