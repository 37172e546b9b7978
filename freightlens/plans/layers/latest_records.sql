-- The record of each booking that was loaded last.
-- uses: clean_bookings
SELECT * FROM clean_bookings
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingest_ts DESC, record_id DESC) = 1
