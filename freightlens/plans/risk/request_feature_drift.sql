-- Total variation and Kolmogorov-Smirnov distances between history and requests.
-- uses: risk_features, request_records
WITH sides AS (
    SELECT 1 AS seen, 0 AS asked, * FROM risk_features
    UNION ALL BY NAME SELECT 0 AS seen, 1 AS asked, * FROM request_records
    -- A row of neither side keeps the features that have no values.
    UNION ALL BY NAME SELECT 0 AS seen, 0 AS asked
), categories AS (
    SELECT feature, value, count(value) FILTER (seen = 1) AS h, count(value) FILTER (asked = 1) AS r
    FROM sides UNPIVOT INCLUDE NULLS (
        value FOR feature IN (mode, channel, customer_type, origin_hub, destination_hub, service_code)
    )
    GROUP BY ALL
), numbers AS (
    SELECT feature, value, count(value) FILTER (seen = 1) AS h, count(value) FILTER (asked = 1) AS r
    FROM sides UNPIVOT INCLUDE NULLS (
        value FOR feature IN (lead_time_days, weight_kg, volume_m3, capacity_utilization, is_international)
    )
    GROUP BY ALL
)
SELECT
    feature,
    sum(h)::BIGINT AS history_values,
    sum(r)::BIGINT AS request_values,
    sum(gap) / 2 AS distance,
    sum(if(h = 0, r, 0))::BIGINT AS unseen_values
FROM (
    SELECT *, abs(h / nullif(sum(h) OVER whole, 0) - r / nullif(sum(r) OVER whole, 0)) AS gap
    FROM categories
    WINDOW whole AS (PARTITION BY feature)
)
GROUP BY feature
UNION ALL
SELECT feature, sum(h)::BIGINT, sum(r)::BIGINT, max(gap), NULL
FROM (
    SELECT
        *,
        abs(sum(h) OVER up_to / nullif(sum(h) OVER whole, 0) - sum(r) OVER up_to / nullif(sum(r) OVER whole, 0)) AS gap
    FROM numbers
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
GROUP BY feature
