-- The fifteen busiest lane and mode combinations.
-- uses: lane_concentration
SELECT
    row_number() OVER (
        ORDER BY bookings DESC, origin_hub NULLS LAST, destination_hub NULLS LAST, mode NULLS LAST
    )::INT AS place,
    * EXCLUDE (origin_hub, destination_hub, distinct_customers)
FROM lane_concentration
QUALIFY place <= 15
