-- The daily volume mart.
-- uses: clean_bookings
SELECT
    booking_date,
    mode,
    count(*) AS bookings,
    round(sum(weight_kg::DECIMAL(18, 6)), 1)::DOUBLE AS total_weight_kg,
    round(sum(volume_m3::DECIMAL(18, 6)), 2)::DOUBLE AS total_volume_m3,
    round(avg(capacity_utilization::DECIMAL(18, 6))::DECIMAL(38, 12), 4)::DOUBLE AS avg_capacity_utilization,
    round(avg(lead_time_days::DECIMAL(18, 6))::DECIMAL(38, 12), 2)::DOUBLE AS avg_lead_time_days
FROM clean_bookings
GROUP BY ALL
