SELECT load_id, lane, shipper_name FROM usable_loads WHERE equipment_type IS NULL
