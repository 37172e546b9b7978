-- The monthly quality mart.
-- uses: clean_bookings
SELECT
    booking_month,
    count(*) AS bookings,
    round(avg(first_time_right::INT)::DECIMAL(38, 12), 4)::DOUBLE AS ftr_rate,
    round(avg(is_electronic::INT)::DECIMAL(38, 12), 4)::DOUBLE AS electronic_share,
    round(avg(defect_count::DECIMAL(18, 6))::DECIMAL(38, 12), 3)::DOUBLE AS avg_defects_per_booking,
    round(avg(no_show::INT)::DECIMAL(38, 12), 4)::DOUBLE AS no_show_rate
FROM clean_bookings
GROUP BY ALL
