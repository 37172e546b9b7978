-- Monthly bookings against one and twelve months earlier.
-- uses: monthly_volume_by_mode
SELECT
    now.*,
    coalesce(previous.bookings, 0) AS previous_month_bookings,
    coalesce(year_ago.bookings, 0) AS year_ago_bookings,
    (now.bookings - previous.bookings) / previous.bookings AS month_growth,
    (now.bookings - year_ago.bookings) / year_ago.bookings AS year_growth
FROM monthly_volume_by_mode AS now
LEFT JOIN monthly_volume_by_mode AS previous
    ON previous.mode IS NOT DISTINCT FROM now.mode AND previous.booking_month = now.booking_month - INTERVAL 1 MONTH
LEFT JOIN monthly_volume_by_mode AS year_ago
    ON year_ago.mode IS NOT DISTINCT FROM now.mode AND year_ago.booking_month = now.booking_month - INTERVAL 1 YEAR
WHERE now.booking_month IS NOT NULL
