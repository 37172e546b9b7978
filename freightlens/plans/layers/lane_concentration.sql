-- The lane mart.
-- uses: clean_bookings
SELECT
    lane,
    origin_hub,
    destination_hub,
    mode,
    count(*) AS bookings,
    count(DISTINCT customer_id) AS distinct_customers,
    round(sum(weight_kg::DECIMAL(18, 6)), 1)::DOUBLE AS total_weight_kg,
    round(avg(first_time_right::INT)::DECIMAL(38, 12), 4)::DOUBLE AS ftr_rate,
    round(avg(lead_time_days::DECIMAL(18, 6))::DECIMAL(38, 12), 2)::DOUBLE AS avg_lead_time_days
FROM clean_bookings
GROUP BY ALL
