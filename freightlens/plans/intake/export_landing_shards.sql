-- What each of the eight shards holds.
-- uses: typed_bookings
SELECT
    shard,
    count(*) AS records,
    min(booking_ts) AS first_booking_ts,
    max(booking_ts) AS last_booking_ts,
    sum(weight_kg::DECIMAL(18, 6))::DOUBLE AS total_weight_kg
FROM (SELECT *, (ntile(8) OVER (ORDER BY booking_ts NULLS LAST, record_id) - 1)::INT AS shard FROM typed_bookings)
GROUP BY ALL
