-- Records with a booking id, with the derived columns and their provenance.
-- uses: typed_bookings
SELECT
    *,
    coalesce(channel IN ('API', 'EDI'), false) AS is_electronic,
    origin_hub || '-' || destination_hub AS lane,
    CASE WHEN available_capacity > 0 THEN
        sign(booked_capacity) * (
            (20000 * abs(booked_capacity * 1e6)::HUGEINT + (available_capacity * 1e6)::HUGEINT)
            // (2 * (available_capacity * 1e6)::HUGEINT)
        ) / 1e4
    END AS capacity_utilization,
    missing_address::INT + missing_customs_doc::INT + wrong_weight::INT + missing_service_code::INT AS defect_count,
    booking_ts::DATE AS booking_date,
    date_trunc('week', booking_ts)::TIMESTAMP AS booking_week,
    date_trunc('month', booking_ts)::TIMESTAMP AS booking_month
FROM typed_bookings
WHERE booking_id IS NOT NULL
