-- Every raw record with its times as UTC timestamps. A time counts only if it prints back as it was written.
SELECT * REPLACE (
    CASE WHEN try_cast(booking_ts AS TIMESTAMP_S)::VARCHAR = booking_ts AND length(booking_ts) = 19
        THEN try_cast(booking_ts AS TIMESTAMP) END AS booking_ts,
    CASE WHEN try_cast(departure_ts AS TIMESTAMP_S)::VARCHAR = departure_ts AND length(departure_ts) = 19
        THEN try_cast(departure_ts AS TIMESTAMP) END AS departure_ts,
    try_cast(amendment_count AS INT) AS amendment_count,
    make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
)
FROM raw_bookings
