SELECT replace(axis, '_state', '') AS side, axis_value AS state, state_name, k.* EXCLUDE (axis, axis_value)
FROM kpi_by_axis AS k LEFT JOIN state_names ON state_code = axis_value
WHERE axis IN ('pickup_state', 'delivery_state')
