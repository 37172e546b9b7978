-- Each customer's five most recent bookings that needed correction.
-- uses: clean_bookings
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY booking_ts DESC NULLS LAST, record_id)::INT AS place,
    record_id, booking_id, booking_ts, channel, lane, defect_reason,
    count(*) OVER (PARTITION BY customer_id) AS customer_failures
FROM clean_bookings
WHERE customer_id IS NOT NULL AND NOT first_time_right
QUALIFY place <= 5
