-- The lane mart added up over modes, numbered by bookings.
-- uses: lane_concentration
SELECT *, row_number() OVER (ORDER BY bookings DESC, lane NULLS LAST)::INT AS place
FROM (
    SELECT
        lane,
        sum(bookings)::BIGINT AS bookings,
        round(sum(total_weight_kg::DECIMAL(18, 6)), 0)::DOUBLE AS total_weight_kg
    FROM lane_concentration
    GROUP BY lane
)
