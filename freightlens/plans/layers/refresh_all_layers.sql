-- The size of every layer, counted straight from the landed lines.
-- uses: landed_objects
WITH bronze AS (
    SELECT
        object ->> 'booking_id' AS booking_id,
        object ->> 'booking_ts' AS written,
        CASE WHEN try_cast(written AS TIMESTAMP_S)::VARCHAR = written THEN try_cast(written AS TIMESTAMP) END AS booked,
        object ->> 'mode' AS mode,
        object ->> 'channel' AS channel,
        [object ->> 'origin_hub', object ->> 'destination_hub'] AS ends,
        [bound FOR bound IN [1, 3, 7, 14] IF try_cast(object ->> 'lead_time_days' AS DOUBLE) < bound] AS bounds_undercut
    FROM landed_objects
    WHERE NOT is_blank
), silver AS (
    SELECT * FROM bronze WHERE booking_id IS NOT NULL
)
SELECT 'bronze_bookings' AS table_name, 'bronze' AS layer, count(*) AS row_count, count(booking_id) AS bookings
FROM bronze
UNION ALL SELECT 'bookings_clean', 'silver', count(*), count(*) FROM silver
UNION ALL SELECT 'volume_daily_by_mode', 'gold', count(DISTINCT (booked::DATE, mode)), count(*) FROM silver
UNION ALL SELECT 'lane_concentration', 'gold', count(DISTINCT (ends, mode)), count(*) FROM silver
UNION ALL SELECT 'booking_velocity', 'gold', count(DISTINCT (yearweek(booked), bounds_undercut)), count(*) FROM silver
UNION ALL SELECT 'quality_by_channel', 'gold', count(DISTINCT [channel]), count(*) FROM silver
UNION ALL SELECT 'completeness_breakdown', 'gold', count(DISTINCT [channel]), count(*) FROM silver
UNION ALL SELECT 'quality_monthly_trend', 'gold', count(DISTINCT [last_day(booked)]), count(*) FROM silver
