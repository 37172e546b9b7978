-- Replies by the model's category and by the booking's first flag.
-- uses: parsed_replies, latest_records
SELECT *, replies / sum(replies) OVER (PARTITION BY flag_category) AS share
FROM (
    SELECT
        CASE
            WHEN record_id IS NULL THEN 'NO_BOOKING'
            WHEN missing_customs_doc THEN 'CUSTOMS'
            WHEN missing_address THEN 'ADDRESS'
            WHEN wrong_weight THEN 'WEIGHT_DIMS'
            WHEN missing_service_code THEN 'SERVICE_CODE'
            ELSE 'NO_FLAG'
        END AS flag_category,
        defect_category,
        count(DISTINCT reply_id) AS replies
    FROM parsed_replies LEFT JOIN latest_records USING (booking_id)
    GROUP BY ALL
)
