-- The store after upserting every booking's latest record.
-- uses: stored_bookings, wanted_bookings
SELECT *, 'kept' AS action FROM stored_bookings ANTI JOIN wanted_bookings USING (booking_id)
UNION ALL SELECT *, 'updated' FROM wanted_bookings SEMI JOIN stored_bookings USING (booking_id)
UNION ALL SELECT *, 'inserted' FROM wanted_bookings ANTI JOIN stored_bookings USING (booking_id)
