-- Every lane's place by bookings and by weight.
-- uses: lanes_across_modes
SELECT
    lane,
    bookings AS total_bookings,
    total_weight_kg,
    row_number() OVER (ORDER BY bookings DESC, lane)::INT AS place_by_bookings,
    row_number() OVER (ORDER BY total_weight_kg DESC NULLS LAST, lane)::INT AS place_by_weight,
    place_by_bookings <= 10 AS top_ten
FROM lanes_across_modes
WHERE lane IS NOT NULL
