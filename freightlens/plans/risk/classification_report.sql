-- Precision, recall and F1 per class and model version, with accuracy and averages.
-- uses: judged_predictions
WITH classes AS (
    SELECT
        model_version,
        class::INT::VARCHAR AS entry,
        coalesce(avg((is_positive = class)::INT) FILTER (is_flagged = class), 0) AS "precision",
        coalesce(avg((is_flagged = class)::INT) FILTER (is_positive = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (is_positive = class) AS support
    FROM (SELECT *, unnest([false, true]) AS class FROM judged_predictions)
    GROUP BY model_version, class
)
SELECT * FROM classes
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, avg((is_flagged = is_positive)::INT), count(*)
    FROM judged_predictions GROUP BY model_version
UNION ALL SELECT model_version, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model_version
UNION ALL SELECT
        model_version, 'weighted avg',
        weighted_avg("precision", support), weighted_avg(recall, support), weighted_avg(f1, support),
        sum(support)::BIGINT
    FROM classes GROUP BY model_version
