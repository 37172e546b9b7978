-- Each prediction with a known risk and outcome, once.
SELECT DISTINCT *, logged_risk >= 0.5 AS is_flagged, needs_correction = 1 AS is_positive
FROM prediction_log
WHERE logged_risk IS NOT NULL AND needs_correction IS NOT NULL
