-- Each lane's trailing 28 days against the 28 before, from a window over single bookings.
-- uses: clean_bookings
SELECT DISTINCT
    lane,
    booking_date,
    count(*) OVER (PARTITION BY lane, booking_date) AS bookings,
    count(*) OVER recent AS bookings_28d,
    avg(first_time_right::INT) OVER recent AS ftr_rate_28d,
    avg(first_time_right::INT) OVER earlier AS ftr_rate_prior_28d
FROM clean_bookings
WHERE lane IS NOT NULL AND booking_date IS NOT NULL
WINDOW
    recent AS (PARTITION BY lane ORDER BY booking_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW),
    earlier AS (
        PARTITION BY lane ORDER BY booking_date RANGE BETWEEN INTERVAL 55 DAYS PRECEDING AND INTERVAL 28 DAYS PRECEDING
    )
