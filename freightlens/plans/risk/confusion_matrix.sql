-- Confusion counts per model version and channel.
-- uses: judged_predictions
SELECT
    model_version,
    channel,
    count(*) AS predictions,
    count(*) FILTER (NOT is_flagged AND NOT is_positive) AS tn,
    count(*) FILTER (is_flagged AND NOT is_positive) AS fp,
    count(*) FILTER (NOT is_flagged AND is_positive) AS fn,
    count(*) FILTER (is_flagged AND is_positive) AS tp,
    avg(is_positive::INT) AS positive_rate
FROM judged_predictions
GROUP BY ALL
