-- The store with the first record of every booking it lacked.
-- uses: stored_bookings, serving_bookings, earliest_records
SELECT *, false AS inserted FROM stored_bookings
UNION ALL
SELECT * EXCLUDE (record_id), true
FROM serving_bookings SEMI JOIN earliest_records USING (record_id) ANTI JOIN stored_bookings USING (booking_id)
