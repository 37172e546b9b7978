-- The channels by first-time-right rate.
-- uses: clean_bookings
SELECT *, row_number() OVER (ORDER BY ftr_rate DESC NULLS LAST, channel)::INT AS place
FROM (
    SELECT
        channel,
        count(*) FILTER (first_time_right) / nullif(count(first_time_right), 0) AS ftr_rate,
        count(*) AS bookings
    FROM clean_bookings
    WHERE channel IS NOT NULL
    GROUP BY ALL
)
