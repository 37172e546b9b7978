-- The clean table.
-- uses: clean_bookings
SELECT * EXCLUDE (source_file, ingest_ts) FROM clean_bookings
