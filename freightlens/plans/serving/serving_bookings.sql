-- Clean bookings in the shape the application reads, with their record id.
-- uses: clean_bookings
SELECT
    record_id, booking_id, booking_ts, mode, channel, is_electronic, customer_type, lane, is_international,
    coalesce(weight_kg, 0) AS weight_kg,
    coalesce(capacity_utilization, 0) AS capacity_utilization,
    coalesce(lead_time_days, 0) AS lead_time_days,
    first_time_right,
    coalesce(amendment_count, 0) AS amendment_count,
    no_show
FROM clean_bookings
