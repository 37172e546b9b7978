-- What each landed file holds.
-- uses: landed_objects
SELECT
    file_name,
    count(*) FILTER (NOT is_blank) AS raw_rows,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (NOT is_blank) - count(object) AS corrupt_rows,
    count(object) - count(object ->> 'booking_id') AS rows_without_id,
    count(DISTINCT object ->> 'booking_id') AS distinct_bookings
FROM landed_objects
GROUP BY ALL
