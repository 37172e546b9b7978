-- The categories by frequency with their most frequent remediation.
-- uses: parsed_replies
SELECT
    defect_category,
    count(*) AS defect_count,
    row_number() OVER (ORDER BY count(*) DESC, defect_category)::INT AS place,
    first(remediation ORDER BY suggested DESC, remediation) AS top_remediation,
    max(suggested) AS top_remediation_count,
    count(DISTINCT remediation) AS distinct_remediations
FROM (SELECT *, count(remediation) OVER (PARTITION BY defect_category, remediation) AS suggested FROM parsed_replies)
WHERE defect_category IS NOT NULL
GROUP BY defect_category
