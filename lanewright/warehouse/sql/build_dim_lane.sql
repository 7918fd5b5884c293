SELECT DISTINCT lane_id, lane,
    pickup_city, pickup_state, origin.state_name AS pickup_state_name,
    delivery_city, delivery_state, destination.state_name AS delivery_state_name,
    lane_type
FROM usable_loads
LEFT JOIN state_names AS origin ON origin.state_code = pickup_state
LEFT JOIN state_names AS destination ON destination.state_code = delivery_state
