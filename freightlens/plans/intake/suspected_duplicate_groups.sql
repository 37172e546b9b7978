-- Duplicate groups by brute force: every linked pair, then everything each booking can reach.
-- uses: earliest_records
WITH RECURSIVE links AS (
    SELECT a.booking_id, b.booking_id AS other, customer_id
    FROM earliest_records AS a JOIN earliest_records AS b USING (customer_id, origin_hub, destination_hub)
    WHERE a.booking_id <> b.booking_id
        AND abs(date_diff('second', a.booking_ts, b.booking_ts)) <= 3600
        AND (a.weight_kg = b.weight_kg OR a.departure_ts = b.departure_ts)
), reach AS (
    SELECT DISTINCT booking_id, booking_id AS other, customer_id FROM links
    UNION
    SELECT reach.booking_id, links.other, reach.customer_id FROM reach JOIN links ON links.booking_id = reach.other
)
SELECT booking_id, customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
