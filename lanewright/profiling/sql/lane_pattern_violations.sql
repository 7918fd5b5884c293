SELECT lane, count(*) AS row_count
FROM raw_loads
WHERE NOT regexp_full_match(lane, '[A-Za-z\t-\r\x{85}\pZ,.-]+(->|-)[A-Za-z\t-\r\x{85}\pZ,.-]+')
GROUP BY lane
