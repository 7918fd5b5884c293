WITH loads AS (SELECT * FROM stage_loads JOIN enrich_loads USING (load_id))
SELECT 'shipper' AS dimension, shipper_id AS member_id, shipper_name AS member_name FROM loads
UNION SELECT 'carrier', carrier_id, carrier_name FROM loads
UNION SELECT 'equipment', equipment_id, equipment_type FROM usable_loads WHERE equipment_type IS NOT NULL
