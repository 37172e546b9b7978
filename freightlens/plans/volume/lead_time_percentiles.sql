-- Nearest-rank lead-time percentiles, picked from each group's sorted values.
-- uses: clean_bookings
SELECT
    origin_hub,
    mode,
    len(sorted) AS bookings,
    sorted[(10 * len(sorted) + 99) // 100] AS p10_days,
    sorted[(50 * len(sorted) + 99) // 100] AS p50_days,
    sorted[(90 * len(sorted) + 99) // 100] AS p90_days,
    sorted[(99 * len(sorted) + 99) // 100] AS p99_days,
    same_day_share
FROM (
    SELECT origin_hub, mode, list_sort(list(lead_time_days)) AS sorted, avg((lead_time_days < 1)::INT) AS same_day_share
    FROM clean_bookings
    WHERE lead_time_days IS NOT NULL
    GROUP BY ALL
)
