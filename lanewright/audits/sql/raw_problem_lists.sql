-- The problems of each raw row, without the row's locator, whose form depends on how the table is stored.
SELECT any_value(value) FILTER (column_name = 'load_id') AS load_id,
    list(column_name || ':' || problem ORDER BY position) FILTER (problem IS NOT NULL) AS problem_columns,
    count(problem)::INT AS n_problems
FROM (
    SELECT *,
        CASE WHEN value IS NULL THEN 'null'
            WHEN data_type = 'text' AND trim(value, ' ') = '' THEN 'blank'
            WHEN data_type = 'number' AND try_cast(value AS DOUBLE) = 0 THEN 'zero'
        END AS problem
    FROM raw_cells
)
GROUP BY row_no
HAVING n_problems > 0
