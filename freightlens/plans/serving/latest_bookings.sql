-- The 5,000 most recent booking records.
-- uses: serving_bookings
SELECT row_number() OVER (ORDER BY booking_ts DESC NULLS LAST, record_id)::INT AS place, * EXCLUDE (record_id)
FROM serving_bookings
QUALIFY place <= 5000
