-- Each booking counted in the seven periods that cover it.
-- uses: clean_bookings
SELECT
    (booking_date - age)::TIMESTAMP AS period_start,
    (booking_date - age + 7)::TIMESTAMP AS period_end,
    channel,
    count(*) AS bookings,
    count(*) FILTER (NOT first_time_right) AS failures,
    avg(first_time_right::INT) AS ftr_rate,
    avg((amendment_count > 0)::INT) AS amendment_rate
FROM (SELECT *, unnest(range(7))::INT AS age FROM clean_bookings WHERE booking_ts IS NOT NULL)
GROUP BY ALL
