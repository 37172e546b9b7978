-- Rule counts per source file.
-- uses: typed_bookings
SELECT
    source_file,
    count(*) AS rows_in,
    count(*) - count(booking_id) AS dropped,
    count(booking_id) AS rows_written,
    count(*) FILTER (departure_ts < booking_ts) AS bad_timestamps,
    count(*) FILTER (weight_kg < 0) AS negative_weights
FROM typed_bookings
GROUP BY ALL
