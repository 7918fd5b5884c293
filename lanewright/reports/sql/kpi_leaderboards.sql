SELECT replace(axis, '_name', '') AS entity, axis_value AS name,
    row_number() OVER (PARTITION BY axis ORDER BY delivered_loads DESC, axis_value) AS position,
    * EXCLUDE (axis, axis_value)
FROM kpi_by_axis
WHERE axis IN ('lane', 'shipper_name', 'carrier_name')
