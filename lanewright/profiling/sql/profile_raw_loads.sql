SELECT column_name, data_type,
    count(row_no) AS row_count,
    row_count - count(value) AS missing_count,
    count(value) AS non_missing_count,
    (100 * missing_count / nullif(row_count, 0))::DECIMAL(18,10)::DECIMAL(4,1) AS missing_pct,
    count(*) FILTER (data_type = 'text' AND regexp_full_match(value, '[\t-\r\x{85}\pZ]*')) AS blank_string_count,
    count(*) FILTER (data_type = 'number' AND value = '0.00') AS zero_count,
    missing_count + blank_string_count + zero_count AS empty_like_total,
    (100 * empty_like_total / nullif(row_count, 0))::DECIMAL(18,10)::DECIMAL(4,1) AS empty_like_pct,
    count(DISTINCT value) <= 1 AS is_constant,
    CASE WHEN is_constant THEN if(data_type = 'timestamp', left(min(value), 19), min(value)) END AS constant_value,
    CASE WHEN column_name = 'has_mobile_app_tracking_1' THEN
        (SELECT count(*) = 0 FROM raw_loads WHERE has_mobile_app_tracking IS DISTINCT FROM has_mobile_app_tracking_1)
    END AS equals_base_column
FROM raw_columns LEFT JOIN raw_cells USING (column_name, data_type)
GROUP BY column_name, data_type
