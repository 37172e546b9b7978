-- The versions of each booking, by comparing every record with the one loaded before it.
WITH contents AS (
    SELECT booking_id, record_id, source_file, make_timestamp(epoch_us(ingest_ts)) AS loaded,
        struct_pack(*COLUMNS(* EXCLUDE (record_id, source_file, ingest_ts))) AS content
    FROM raw_bookings
    WHERE booking_id IS NOT NULL
), starts AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY booking_id) AS records
    FROM contents
    WINDOW in_order AS (PARTITION BY booking_id ORDER BY loaded, record_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_order
), versions AS (
    SELECT booking_id, row_number() OVER in_order AS version_no, record_id, source_file,
        loaded AS valid_from, lead(loaded) OVER in_order AS valid_to,
        coalesce(lead(place) OVER in_order, records + 1) - place AS deliveries,
        to_json(content) AS own, to_json(lag(content) OVER in_order) AS earlier
    FROM starts
    WINDOW in_order AS (PARTITION BY booking_id ORDER BY place)
)
SELECT * EXCLUDE (own, earlier),
    [
        field FOR field IN json_keys(own)
        IF version_no > 1 AND (own -> field) IS DISTINCT FROM (earlier -> field)
            AND NOT list_has_all(['0.0', '-0.0'], [(own -> field)::TEXT, (earlier -> field)::TEXT])
    ] AS changed_fields
FROM versions
