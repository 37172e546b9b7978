-- The weekly velocity mart.
-- uses: bucketed_bookings
SELECT
    booking_week,
    lead_bucket,
    count(*) AS bookings,
    round(avg(lead_time_days::DECIMAL(18, 6))::DECIMAL(38, 12), 2)::DOUBLE AS avg_lead_time_days
FROM bucketed_bookings
GROUP BY ALL
