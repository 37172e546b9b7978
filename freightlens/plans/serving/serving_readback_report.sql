-- The four reads of the application.
SELECT section, place::INT AS place, metric, channel, n, value, booking_id, mode, lane, first_time_right
FROM (
    SELECT
        'kpi' AS section,
        row_number() OVER (ORDER BY metric) AS place,
        metric,
        round(value::DECIMAL(38, 12), 4)::DOUBLE AS value
    FROM kpi_store
    UNION ALL BY NAME
    SELECT 'total' AS section, 1 AS place, count(*) AS n FROM booking_store
    UNION ALL BY NAME
    SELECT
        'channel' AS section,
        row_number() OVER (ORDER BY count(*) DESC, channel NULLS LAST) AS place,
        channel,
        count(*) AS n,
        round(avg(first_time_right::INT)::DECIMAL(38, 12), 3)::DOUBLE AS value
    FROM booking_store
    GROUP BY channel
    UNION ALL BY NAME
    SELECT 'latest' AS section, row_number() OVER (ORDER BY booking_ts DESC NULLS LAST, booking_id) AS place, *
    FROM booking_store
    QUALIFY place <= 5
)
