-- Bookings per lead-time bucket.
-- uses: bucketed_bookings
SELECT lead_bucket, count(*) AS bookings FROM bucketed_bookings GROUP BY ALL
