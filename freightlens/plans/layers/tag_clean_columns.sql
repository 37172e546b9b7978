-- Each column tag with the rows in which its column is filled.
-- uses: clean_bookings
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_bookings) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), tags (tag_key, tag_value, column_names) AS (
    VALUES
        ('kpi_family', 'quality', ['first_time_right', 'amendment_count', 'no_show', 'channel', 'defect_reason']),
        ('kpi_family', 'volume', ['booked_capacity', 'lead_time_days', 'origin_hub', 'destination_hub']),
        ('topic', 'automation_share', ['channel']),
        ('topic', 'booking_velocity', ['lead_time_days']),
        ('topic', 'lane', ['origin_hub', 'destination_hub']),
        ('genai_input', 'true', ['defect_reason'])
)
SELECT column_name, tag_key, tag_value, filled_rows
FROM (SELECT tag_key, tag_value, unnest(column_names) AS column_name FROM tags)
JOIN filled USING (column_name)
