-- The raw table's columns with their position and their family of types.
SELECT column_name, row_number() OVER () AS position,
    CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp'
        ELSE 'number'
    END AS data_type
FROM (UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM raw_loads) ON COLUMNS(*) INTO NAME column_name VALUE column_type)
