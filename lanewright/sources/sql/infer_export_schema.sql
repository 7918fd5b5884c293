WITH header AS (SELECT line, f FROM export_fields WHERE line_no = 1 ORDER BY file_id LIMIT 1),
names AS (
    SELECT position, name, row_number() OVER (PARTITION BY name ORDER BY position) - 1 AS earlier_uses
    FROM (SELECT unnest(f) AS name, generate_subscripts(f, 1) AS position FROM header)
),
cells AS (
    SELECT nullif(trim(unnest(f), ' '), '') AS value, generate_subscripts(f, 1) AS position
    FROM export_fields
    WHERE line_no <> 1 AND line <> (SELECT line FROM header) AND len(f) = (SELECT len(f) FROM header)
)
SELECT position::INT AS position,
    name || if(earlier_uses > 0, '_' || earlier_uses, '') AS column_name,
    CASE WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'decimal'
        WHEN bool_and(value = coalesce(try_strptime(value, '%Y-%m-%d %H:%M:%S')::VARCHAR, '')) THEN 'timestamp'
        ELSE 'text'
    END AS inferred_type,
    count(value) AS non_missing_count
FROM names LEFT JOIN cells USING (position)
GROUP BY position, name, earlier_uses
