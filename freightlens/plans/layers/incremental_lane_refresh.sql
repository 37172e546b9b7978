-- The lane mart rows that each quarterly load touches, each computed afresh from all bookings up to it.
-- uses: clean_bookings
WITH loaded AS (
    SELECT *, date_trunc('quarter', ingest_ts)::DATE AS loaded_in FROM clean_bookings
), touched AS (
    SELECT DISTINCT loaded_in AS load_quarter, origin_hub, destination_hub, mode FROM loaded
)
SELECT
    touched.*,
    count(*) FILTER (loaded_in = load_quarter) AS new_bookings,
    count(*) AS bookings,
    count(DISTINCT customer_id) AS distinct_customers,
    round(sum(weight_kg::DECIMAL(18, 6)), 1)::DOUBLE AS total_weight_kg,
    round(avg(first_time_right::INT)::DECIMAL(38, 12), 4)::DOUBLE AS ftr_rate,
    round(avg(lead_time_days::DECIMAL(18, 6))::DECIMAL(38, 12), 2)::DOUBLE AS avg_lead_time_days
FROM touched JOIN loaded
    ON loaded_in <= load_quarter
    AND loaded.origin_hub IS NOT DISTINCT FROM touched.origin_hub
    AND loaded.destination_hub IS NOT DISTINCT FROM touched.destination_hub
    AND loaded.mode IS NOT DISTINCT FROM touched.mode
GROUP BY ALL
