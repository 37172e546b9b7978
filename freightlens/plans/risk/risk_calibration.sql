-- Predicted against observed rates in ten bins of risk.
-- uses: judged_predictions
SELECT
    model_version,
    least(9, floor(logged_risk::DECIMAL(18, 12) * 10))::INT AS risk_bin,
    count(*) AS predictions,
    avg(logged_risk) AS mean_risk,
    avg(needs_correction) AS observed_rate,
    avg((logged_risk - needs_correction) ** 2) AS mean_squared_gap
FROM judged_predictions
GROUP BY ALL
