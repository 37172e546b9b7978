-- Each top-level key of the landed objects with each type it has had.
-- uses: landed_objects
WITH entries AS (
    SELECT file_name, landed_at, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS sql_type
    FROM landed_objects
), booking_fields AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (record_id, source_file, ingest_ts) FROM raw_bookings)
)
SELECT
    field,
    CASE
        WHEN sql_type = 'VARCHAR' THEN 'string'
        WHEN sql_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(sql_type)
    END AS json_type,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    make_timestamp(epoch_us(min(landed_at))) AS first_landed_at,
    bool_or(field IN (SELECT column_name FROM booking_fields)) AS expected
FROM entries
GROUP BY 1, 2
