-- Every prediction tried against every whole-percent threshold.
-- uses: judged_predictions
SELECT
    model_version,
    threshold_pct,
    count(*) FILTER (logged_risk::DECIMAL(18, 12) * 100 >= threshold_pct) AS flagged,
    count(*) FILTER (logged_risk::DECIMAL(18, 12) * 100 >= threshold_pct AND is_positive) AS caught,
    flagged / count(*) AS flagged_share,
    caught / nullif(flagged, 0) AS "precision",
    caught / nullif(count(*) FILTER (is_positive), 0) AS recall
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM judged_predictions)
GROUP BY model_version, threshold_pct
