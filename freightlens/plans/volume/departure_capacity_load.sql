-- Space booked against the allotment of each departure.
-- uses: latest_records
SELECT *, booked / allotment AS utilization, booked > allotment AS overbooked
FROM (
    SELECT
        lane,
        mode,
        departure_ts::DATE AS departure_date,
        count(*) AS bookings,
        coalesce(sum(booked_capacity::DECIMAL(18, 6)), 0)::DOUBLE AS booked,
        max(available_capacity) FILTER (available_capacity > 0) AS allotment
    FROM latest_records
    WHERE cancelled IS NOT TRUE AND lane IS NOT NULL AND mode IS NOT NULL AND departure_ts IS NOT NULL
    GROUP BY ALL
)
