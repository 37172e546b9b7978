-- Every defect by the latest usable reply to its text, or else by keyword.
-- uses: classify_defects_by_keyword, parsed_replies
SELECT
    record_id,
    booking_id,
    coalesce(replied, defect_category) AS defect_category,
    if(replied IS NULL, 'classifier', 'reply') AS answered_by
FROM classify_defects_by_keyword
LEFT JOIN (
    SELECT defect_reason, last(defect_category ORDER BY replied_at, reply_id) AS replied
    FROM parsed_replies
    WHERE usable
    GROUP BY ALL
) USING (defect_reason)
