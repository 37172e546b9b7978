-- Cancellations, no-shows and lost capacity by mode, lead time and quality.
-- uses: bucketed_bookings
SELECT
    mode,
    lead_bucket,
    first_time_right,
    count(*) AS bookings,
    avg(cancelled::INT) AS cancel_rate,
    avg(no_show::INT) AS no_show_rate,
    coalesce(sum(booked_capacity::DECIMAL(18, 6)) FILTER (cancelled OR no_show), 0)::DOUBLE AS lost_capacity
FROM bucketed_bookings
GROUP BY ALL
