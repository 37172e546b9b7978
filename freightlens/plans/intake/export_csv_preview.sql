-- The 200 earliest raw records.
-- uses: typed_bookings
SELECT place, raw_bookings.* EXCLUDE (record_id, source_file, ingest_ts)
FROM (SELECT record_id, row_number() OVER (ORDER BY booking_ts NULLS LAST, record_id)::INT AS place FROM typed_bookings)
JOIN raw_bookings USING (record_id)
WHERE place <= 200
