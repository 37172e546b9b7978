-- All customers by bookings with cumulative share.
-- uses: clean_bookings
WITH customers AS (
    SELECT
        customer_id,
        count(*) AS bookings,
        round(sum(weight_kg::DECIMAL(18, 6)), 1)::DOUBLE AS total_weight_kg,
        count(DISTINCT (origin_hub, destination_hub)) FILTER (lane IS NOT NULL) AS lanes
    FROM clean_bookings
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER ranking AS place,
    bookings / sum(bookings) OVER () AS share,
    sum(bookings) OVER ranking / sum(bookings) OVER () AS cumulative_share
FROM customers
WINDOW ranking AS (ORDER BY bookings DESC, customer_id)
