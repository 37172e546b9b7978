-- Each booking month at its close and now.
-- uses: clean_bookings
SELECT
    booking_month,
    count(*) FILTER (on_time) AS bookings_at_close,
    count(*) FILTER (NOT on_time) AS late_bookings,
    avg(first_time_right::INT) FILTER (on_time) AS ftr_rate_at_close,
    avg(first_time_right::INT) AS ftr_rate_now,
    max(ingest_ts) AS last_ingest_ts
FROM (SELECT *, ingest_ts < booking_month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS on_time FROM clean_bookings)
WHERE booking_month IS NOT NULL
GROUP BY ALL
