-- Bookings each way between two hubs, counted from single bookings.
-- uses: clean_bookings
SELECT
    least(origin_hub, destination_hub) AS first_hub,
    greatest(origin_hub, destination_hub) AS second_hub,
    mode,
    count(*) FILTER (origin_hub < destination_hub) AS outward_bookings,
    count(*) FILTER (origin_hub > destination_hub) AS return_bookings,
    avg(if(origin_hub < destination_hub, 1, -1)) AS imbalance
FROM clean_bookings
WHERE origin_hub <> destination_hub
GROUP BY ALL
