-- Lead time, capacity use and size per mode.
-- uses: clean_bookings
SELECT
    mode,
    count(*) AS bookings,
    avg(lead_time_days::DECIMAL(18, 6)) AS avg_lead_time_days,
    avg(capacity_utilization::DECIMAL(18, 6)) AS avg_capacity_utilization,
    count(*) FILTER (capacity_utilization > 1) AS overbooked,
    CASE mode WHEN 'OCEAN' THEN 'teu' WHEN 'ROAD' THEN 'ldm' WHEN 'AIR' THEN 'chargeable_kg' END AS unit,
    sum(
        (CASE mode WHEN 'OCEAN' THEN teu WHEN 'ROAD' THEN ldm WHEN 'AIR' THEN chargeable_kg END)::DECIMAL(18, 6)
    )::DOUBLE AS total_units
FROM clean_bookings
WHERE mode IS NOT NULL
GROUP BY mode
