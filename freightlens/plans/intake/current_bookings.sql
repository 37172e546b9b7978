-- The latest record of each booking with its deliveries and versions.
-- uses: latest_records
WITH deliveries AS (
    SELECT booking_id, count(*) AS deliveries, make_timestamp(epoch_us(min(ingest_ts))) AS first_ingest_ts
    FROM raw_bookings
    GROUP BY ALL
), versions AS (
    SELECT booking_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (record_id, source_file, ingest_ts) FROM raw_bookings)
    GROUP BY ALL
)
SELECT
    booking_id, record_id, ingest_ts, customer_id, weight_kg, amendment_count::BIGINT AS amendment_count,
    cancelled, no_show, deliveries, versions, first_ingest_ts
FROM latest_records JOIN deliveries USING (booking_id) JOIN versions USING (booking_id)
