-- The four completeness defects ranked within each channel.
-- uses: completeness_breakdown
SELECT
    channel, defect, rate,
    row_number() OVER (PARTITION BY channel ORDER BY rate DESC NULLS LAST, defect)::INT AS place
FROM completeness_breakdown UNPIVOT INCLUDE NULLS (rate FOR defect IN (COLUMNS('^rate_')))
