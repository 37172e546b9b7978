-- The ten lanes with most bookings.
-- uses: lanes_across_modes
SELECT * FROM lanes_across_modes WHERE place <= 10
