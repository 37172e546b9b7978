-- The channel quality mart.
-- uses: clean_bookings
SELECT
    channel,
    is_electronic,
    count(*) AS bookings,
    round(avg(first_time_right::INT)::DECIMAL(38, 12), 4)::DOUBLE AS ftr_rate,
    round(avg(defect_count::DECIMAL(18, 6))::DECIMAL(38, 12), 3)::DOUBLE AS avg_defects_per_booking,
    round(avg((amendment_count > 0)::INT)::DECIMAL(38, 12), 4)::DOUBLE AS amendment_rate,
    round(avg(cancelled::INT)::DECIMAL(38, 12), 4)::DOUBLE AS cancel_rate,
    round(avg(no_show::INT)::DECIMAL(38, 12), 4)::DOUBLE AS no_show_rate
FROM clean_bookings
GROUP BY ALL
