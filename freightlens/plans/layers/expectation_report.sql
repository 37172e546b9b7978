-- Passes, failures and unknowns of each quality rule.
-- uses: typed_bookings
WITH verdicts AS (
    SELECT 'valid_booking_id' AS rule, booking_id IS NOT NULL AS holds FROM typed_bookings
    UNION ALL SELECT 'valid_timestamps', departure_ts >= booking_ts FROM typed_bookings
    UNION ALL SELECT 'non_negative_weight', weight_kg >= 0 FROM typed_bookings
), rules (rule, policy) AS (
    VALUES ('valid_booking_id', 'drop'), ('valid_timestamps', 'warn'), ('non_negative_weight', 'warn')
)
SELECT
    rules.rule,
    policy,
    count(*) FILTER (holds) AS passed_rows,
    count(*) FILTER (NOT holds) AS failed_rows,
    count(verdicts.rule) - count(holds) AS unknown_rows
FROM rules LEFT JOIN verdicts ON verdicts.rule = rules.rule
GROUP BY ALL
