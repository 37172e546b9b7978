-- The store after loading the most recent bookings.
-- uses: stored_bookings, latest_bookings
SELECT *, false AS inserted FROM stored_bookings
UNION ALL
SELECT * EXCLUDE (place), true FROM latest_bookings ANTI JOIN stored_bookings USING (booking_id)
QUALIFY place = min(place) OVER (PARTITION BY booking_id)
