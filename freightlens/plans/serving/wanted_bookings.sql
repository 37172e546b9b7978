-- Each booking's latest record in the shape the application reads.
-- uses: serving_bookings, latest_records
SELECT * EXCLUDE (record_id) FROM serving_bookings SEMI JOIN latest_records USING (record_id)
