-- Each version of each booking once.
SELECT DISTINCT * EXCLUDE (record_id, source_file, ingest_ts) FROM raw_bookings WHERE booking_id IS NOT NULL
