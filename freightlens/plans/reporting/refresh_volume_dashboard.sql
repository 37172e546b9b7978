-- Every row of the volume dashboard.
-- uses: clean_bookings, lanes_across_modes, lead_time_mix, monthly_volume_by_mode
SELECT
    'summary' AS dataset,
    'all' AS item,
    NULL::VARCHAR AS mode,
    count(*) AS bookings,
    round(sum(weight_kg::DECIMAL(18, 6)), 0)::DOUBLE AS total_weight_kg,
    round(avg(lead_time_days::DECIMAL(18, 6))::DECIMAL(38, 12), 2)::DOUBLE AS avg_lead_time
FROM clean_bookings
UNION ALL SELECT 'lanes', lane, NULL, bookings, total_weight_kg, NULL FROM lanes_across_modes WHERE place <= 12
UNION ALL SELECT 'velocity', lead_bucket, NULL, bookings, NULL, NULL FROM lead_time_mix
UNION ALL SELECT 'mode_month', strftime(booking_month, '%Y-%m'), mode, bookings, NULL, NULL FROM monthly_volume_by_mode
