-- The feature table.
-- uses: clean_bookings
SELECT
    record_id, mode, channel, customer_type, origin_hub, destination_hub, service_code,
    coalesce(lead_time_days, 0) AS lead_time_days,
    coalesce(weight_kg, 0) AS weight_kg,
    coalesce(volume_m3, 0) AS volume_m3,
    coalesce(capacity_utilization, 0) AS capacity_utilization,
    if(is_international, 1, 0) AS is_international,
    if(first_time_right, 0, 1) AS needs_correction
FROM clean_bookings
WHERE first_time_right IS NOT NULL
