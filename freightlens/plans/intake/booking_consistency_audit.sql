-- How many bookings break each consistency rule.
-- uses: clean_bookings
WITH counts AS (
    SELECT
        count(*) FILTER (
            origin_hub IS DISTINCT FROM o.hub_code OR destination_hub IS DISTINCT FROM d.hub_code
        ) AS unknown_hub,
        count(*) FILTER (origin_country <> o.country OR destination_country <> d.country) AS wrong_country,
        count(*) FILTER (is_international = (origin_country = destination_country)) AS wrong_international,
        count(*) FILTER (
            abs(lead_time_days::DECIMAL(28, 6) * 86400 - date_diff('second', booking_ts, departure_ts)) > 864
        ) AS wrong_lead_time,
        count(*) FILTER (
            abs(
                booked_capacity::DECIMAL(18, 6)
                - (
                    CASE mode WHEN 'OCEAN' THEN teu WHEN 'ROAD' THEN ldm WHEN 'AIR' THEN chargeable_kg END
                )::DECIMAL(18, 6)
            ) > 0.01
        ) AS wrong_capacity_unit,
        count(*) FILTER (
            first_time_right AND true IN (missing_address, missing_customs_doc, wrong_weight, missing_service_code)
        ) AS defect_but_right,
        count(*) FILTER (cancelled AND no_show) AS cancelled_and_no_show
    FROM clean_bookings
    LEFT JOIN hubs AS o ON o.hub_code = origin_hub
    LEFT JOIN hubs AS d ON d.hub_code = destination_hub
)
FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(*)))
