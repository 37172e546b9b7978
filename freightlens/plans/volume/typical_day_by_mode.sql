-- Each mode's average day in the daily mart.
-- uses: volume_daily_by_mode
SELECT
    mode,
    count(*) AS days,
    sum(bookings)::BIGINT AS bookings,
    round(avg(avg_capacity_utilization::DECIMAL(18, 6))::DECIMAL(38, 12), 4)::DOUBLE AS mean_daily_utilization,
    round(avg(avg_lead_time_days::DECIMAL(18, 6))::DECIMAL(38, 12), 2)::DOUBLE AS mean_daily_lead_time_days
FROM volume_daily_by_mode
WHERE mode IS NOT NULL AND booking_date IS NOT NULL
GROUP BY mode
