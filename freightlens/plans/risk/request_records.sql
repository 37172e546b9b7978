-- One row per what-if booking, each request once.
SELECT request_id, record_no::INT AS record_no, unnest(record)
FROM (
    SELECT request_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM (SELECT DISTINCT * FROM score_requests)
)
