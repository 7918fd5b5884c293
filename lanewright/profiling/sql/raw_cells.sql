-- One row per raw row and column, with the value as text.
WITH texts AS (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM raw_loads)
SELECT *
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
JOIN raw_columns USING (column_name)
