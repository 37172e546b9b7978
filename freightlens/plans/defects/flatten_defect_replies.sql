-- The replies with category and remediation as columns.
-- uses: parsed_replies
SELECT * EXCLUDE (classification, replied_at, usable) FROM parsed_replies
