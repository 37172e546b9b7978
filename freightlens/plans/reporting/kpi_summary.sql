-- The headline figures.
-- uses: clean_bookings
SELECT
    count(*) AS bookings,
    round(avg(first_time_right::INT)::DECIMAL(38, 12), 4)::DOUBLE AS ftr_rate,
    round(avg(is_electronic::INT)::DECIMAL(38, 12), 4)::DOUBLE AS automation_share,
    round(avg(no_show::INT)::DECIMAL(38, 12), 4)::DOUBLE AS no_show_rate,
    round(avg((amendment_count > 0)::INT)::DECIMAL(38, 12), 4)::DOUBLE AS amendment_rate,
    round(avg(lead_time_days::DECIMAL(18, 6))::DECIMAL(38, 12), 2)::DOUBLE AS avg_lead_time_days,
    coalesce(round(ftr_rate::DECIMAL(9, 4) * 100, 1) || '%', '-') AS ftr_percent
FROM clean_bookings
