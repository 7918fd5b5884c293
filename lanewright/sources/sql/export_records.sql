-- Every record with each field read as a time (t), a number (n) and a flag (b), and the record's fault.
WITH readings AS (
    SELECT *,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            THEN try_strptime(trim(x, ' '), '%Y-%m-%d %H:%M:%S') END) AS t,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?\d{1,16}(\.\d\d?)? *')
            THEN try_cast(x AS DECIMAL(18,2)) END) AS n,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '(?i) *(true|t|yes|1) *') THEN true
            WHEN regexp_full_match(x, '(?i) *(false|f|no|0) *') THEN false END) AS b
    FROM export_fields
    WHERE line_no <> 1
)
SELECT *,
    CASE WHEN len(f) IS DISTINCT FROM 31 THEN 'structure'
        WHEN list_count(f) <> list_count(list_select(f, [1, 2, 12, 14, 17, 18]))
            + list_count(list_select(t, [3, 4, 5, 6, 7, 22, 23]))
            + list_count(list_select(n, [8, 9, 10, 11, 13, 16]))
            + list_count(list_select(b, [15, 19, 20, 21, 24, 25, 26, 27, 28, 29, 30, 31])) THEN 'value'
    END AS fault
FROM readings
