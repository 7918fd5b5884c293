SELECT * FROM raw_loads QUALIFY count(*) OVER (PARTITION BY load_id) > 1
