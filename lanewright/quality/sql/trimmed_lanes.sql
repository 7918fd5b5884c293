-- Each raw row's lane with and without its outer spaces.
SELECT load_id, trim(r.lane, ' ') AS lane, r.lane AS exported_lane FROM raw_loads AS r
