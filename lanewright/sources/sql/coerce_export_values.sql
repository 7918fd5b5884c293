SELECT file_id, line_no, f[1] AS load_id,
    t[3] AS quote_date, t[4] AS book_date, t[5] AS source_date, t[6] AS pickup_date, t[7] AS delivery_date,
    n[8] AS book_price, n[9] AS source_price, n[10] AS pnl, n[11] AS mileage,
    regexp_full_match(f[31], '(?i)[\s\pZ]*(true|t|1|yes)[\s\pZ]*') IS TRUE AS load_was_cancelled,
    (list_count(f[3:11]) - list_count(t[3:7]) - list_count(n[8:11]))::INT AS n_unreadable
FROM export_records
WHERE len(f) = 31
