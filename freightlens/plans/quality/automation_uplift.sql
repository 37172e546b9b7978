-- Each customer's manual failures beside those expected of like electronic bookings.
-- uses: clean_bookings
WITH compared AS (
    SELECT
        *,
        coalesce(
            avg((NOT first_time_right)::INT) FILTER (is_electronic) OVER (PARTITION BY mode, is_international),
            avg((NOT first_time_right)::INT) FILTER (is_electronic) OVER ()
        ) AS benchmark
    FROM clean_bookings
    WHERE first_time_right IS NOT NULL
)
SELECT
    customer_id,
    count(*) FILTER (NOT is_electronic) AS manual_bookings,
    manual_bookings / count(*) AS manual_share,
    count(*) FILTER (NOT is_electronic AND NOT first_time_right) AS manual_failures,
    fsum(benchmark) FILTER (NOT is_electronic) AS expected_failures,
    1 - manual_failures / manual_bookings AS manual_ftr_rate,
    1 - expected_failures / manual_bookings AS expected_ftr_rate
FROM compared
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING manual_bookings > 0
