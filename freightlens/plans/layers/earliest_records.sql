-- The record of each booking that was loaded first.
-- uses: clean_bookings
SELECT * FROM clean_bookings
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingest_ts, record_id) = 1
