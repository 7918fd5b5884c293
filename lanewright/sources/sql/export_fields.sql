-- Every export line with its fields as a list of text, which is null where the quoting is broken.
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens FROM export_lines
)
SELECT file_id, line_no, line,
    CASE WHEN array_to_string(tokens, ',') = line THEN
        list_transform(tokens, lambda t: if(starts_with(t, '"'), replace(t[2:-2], '""', '"'), nullif(t, '')))
    END AS f
FROM split
