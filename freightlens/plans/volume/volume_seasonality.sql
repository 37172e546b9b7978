-- Seasonal indices from a dense calendar per mode.
-- uses: clean_bookings
WITH daily AS (
    SELECT mode, booking_date, count(*) AS n
    FROM clean_bookings
    WHERE mode IS NOT NULL AND booking_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT
        mode,
        unnest((SELECT generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY) FROM daily))::DATE
            AS booking_date
    FROM (SELECT DISTINCT mode FROM daily)
), dense AS (
    SELECT mode, booking_date, coalesce(n, 0) AS n, avg(coalesce(n, 0)) OVER (PARTITION BY mode) AS usual
    FROM calendar LEFT JOIN daily USING (mode, booking_date)
)
SELECT
    mode, cycle, slot,
    count(*)::INT AS calendar_days,
    sum(n)::BIGINT AS bookings,
    avg(n) / max(usual) AS seasonal_index
FROM (
    SELECT *, unnest(['weekday', 'month']) AS cycle, unnest([isodow(booking_date), month(booking_date)])::INT AS slot
    FROM dense
)
GROUP BY ALL
