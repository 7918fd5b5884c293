SELECT * FROM raw_lane_mileage_spread__on__export_mileages
