-- Bookings per month and mode.
-- uses: clean_bookings
SELECT booking_month, mode, count(*) AS bookings FROM clean_bookings GROUP BY ALL
