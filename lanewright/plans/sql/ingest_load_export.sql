SELECT file_id, f[1] AS load_id, f[2] AS lane,
    t[3] AS quote_date, t[4] AS book_date, t[5] AS source_date, t[6] AS pickup_date, t[7] AS delivery_date,
    n[8] AS book_price, n[9] AS source_price, n[10] AS pnl, n[11] AS mileage,
    f[12] AS equipment_type, n[13] AS carrier_rating, f[14] AS sourcing_channel, b[15] AS vip_carrier,
    n[16] AS carrier_dropped_us_count, f[17] AS carrier_name, f[18] AS shipper_name,
    b[19] AS carrier_on_time_to_pickup, b[20] AS carrier_on_time_to_delivery, b[21] AS carrier_on_time_overall,
    t[22] AS pickup_appointment_time, t[23] AS delivery_appointment_time,
    b[24] AS has_mobile_app_tracking, b[25] AS has_mobile_app_tracking_1, b[26] AS has_macropoint_tracking,
    b[27] AS has_edi_tracking, b[28] AS contracted_load, b[29] AS load_booked_autonomously,
    b[30] AS load_sourced_autonomously, b[31] AS load_was_cancelled
FROM export_records
WHERE fault IS NULL
