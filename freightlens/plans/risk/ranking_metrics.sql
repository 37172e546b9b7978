-- ROC AUC from the rank sum of the positives, and average precision as their mean precision.
-- uses: judged_predictions
WITH ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(is_positive::INT) OVER (PARTITION BY model_version ORDER BY logged_risk DESC) AS precision_here
    FROM judged_predictions
    WINDOW rising AS (PARTITION BY model_version ORDER BY logged_risk)
)
SELECT
    model_version,
    count(*) AS predictions,
    count(*) FILTER (is_positive) AS positives,
    (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
        / nullif(positives * (predictions - positives), 0) AS roc_auc,
    avg(precision_here) FILTER (is_positive) AS average_precision
FROM ranked
GROUP BY model_version
