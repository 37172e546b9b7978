-- Each channel's daily failures against its 28 days before.
-- uses: clean_bookings
WITH days AS (
    SELECT channel, booking_date, count(*) AS judged, count(*) FILTER (NOT first_time_right) AS failures
    FROM clean_bookings
    WHERE first_time_right IS NOT NULL AND booking_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, sum(earlier.failures) / sum(earlier.judged) AS usual_failure_rate
    FROM days AS today
    LEFT JOIN days AS earlier
        ON earlier.channel IS NOT DISTINCT FROM today.channel
        AND today.booking_date - earlier.booking_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    *,
    (failures - judged * usual_failure_rate)
        / nullif(sqrt(judged * usual_failure_rate * (1 - usual_failure_rate)), 0) AS z_score,
    (z_score >= 3 AND failures >= 5) IS TRUE AS alert
FROM compared
