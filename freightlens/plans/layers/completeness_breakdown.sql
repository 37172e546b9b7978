-- The completeness mart.
-- uses: clean_bookings
SELECT
    channel,
    count(*) AS bookings,
    round(avg(missing_address::INT)::DECIMAL(38, 12), 4)::DOUBLE AS rate_missing_address,
    round(avg(missing_customs_doc::INT)::DECIMAL(38, 12), 4)::DOUBLE AS rate_missing_customs_doc,
    round(avg(wrong_weight::INT)::DECIMAL(38, 12), 4)::DOUBLE AS rate_wrong_weight,
    round(avg(missing_service_code::INT)::DECIMAL(38, 12), 4)::DOUBLE AS rate_missing_service_code
FROM clean_bookings
GROUP BY ALL
