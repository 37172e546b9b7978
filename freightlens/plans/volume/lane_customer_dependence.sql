-- How much each lane depends on its largest customers.
-- uses: clean_bookings
WITH pairs AS (
    SELECT lane, customer_id, count(*) AS n
    FROM clean_bookings
    WHERE lane IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS place,
        sum(n) OVER ranking AS so_far,
        sum(n) OVER (PARTITION BY lane) AS total
    FROM pairs
    WINDOW ranking AS (PARTITION BY lane ORDER BY n DESC, customer_id)
)
SELECT
    lane,
    sum(n)::BIGINT AS bookings,
    count(*) AS customers,
    arg_min(customer_id, place) AS top_customer_id,
    max(n / total) AS top_share,
    sum(n * n) / max(total * total) AS concentration_index,
    min(place) FILTER (2 * so_far >= total) AS customers_for_half
FROM ranked
GROUP BY ALL
