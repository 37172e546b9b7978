-- Every reply with its category and remediation, and whether it is usable.
SELECT
    * EXCLUDE (reply),
    coalesce(reply ->> '$.result.category', reply ->> '$.category') AS defect_category,
    coalesce(reply ->> '$.result.remediation', reply ->> '$.remediation') AS remediation,
    defect_category IN (
        'ADDRESS', 'CUSTOMS', 'WEIGHT_DIMS', 'SERVICE_CODE', 'DUPLICATE', 'SCHEDULING', 'HAZMAT', 'OTHER'
    ) AS usable
FROM (SELECT *, try_cast(classification AS JSON) AS reply FROM defect_replies)
