SELECT audit, load_id, lane, actual_time, appointment_time,
    abs(epoch_us(actual_time) - epoch_us(appointment_time)) / 3.6e9 AS time_diff_hours, stored_flag
FROM on_time_verdicts
WHERE mismatch
