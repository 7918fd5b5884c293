SELECT load_id, shipper_name, carrier_name, equipment_type, lanes.* EXCLUDE (lane_id),
    year(delivery_date)::INT AS year, month(delivery_date)::INT AS month,
    ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month] AS month_label,
    is_delivered, load_was_cancelled, book_price, source_price, pnl_calculated
FROM usable_loads JOIN build_dim_lane AS lanes USING (lane_id)
