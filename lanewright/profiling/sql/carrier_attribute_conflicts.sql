SELECT carrier_name,
    list_sort(list_distinct(list(carrier_rating))) AS ratings, len(ratings)::INT AS n_ratings,
    list_sort(list_distinct(list(vip_carrier))) AS vip_statuses, len(vip_statuses)::INT AS n_vip_statuses
FROM raw_loads
WHERE carrier_name IS NOT NULL
GROUP BY carrier_name
HAVING n_ratings > 1 OR n_vip_statuses > 1
