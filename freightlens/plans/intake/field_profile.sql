-- Nulls, distinct values, lengths and ranges of the thirty booking fields.
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (record_id, source_file, ingest_ts))::VARCHAR FROM raw_bookings)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
), fields AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text, column_type IN ('DOUBLE', 'BIGINT') AS is_number
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, source_file, ingest_ts) FROM raw_bookings)
)
SELECT
    column_name AS field,
    count(cells.field) - count(value) AS null_rows,
    count(DISTINCT if(is_number AND value = '-0.0', '0.0', value)) AS distinct_values,
    CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_rows,
    CASE WHEN is_text THEN max(length(value))::INT END AS max_length,
    CASE WHEN is_number THEN min(try_cast(value AS DOUBLE)) END AS min_value,
    CASE WHEN is_number THEN max(try_cast(value AS DOUBLE)) END AS max_value
FROM fields LEFT JOIN cells ON cells.field = column_name
GROUP BY column_name, is_text, is_number
