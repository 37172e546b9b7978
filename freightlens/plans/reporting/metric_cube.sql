-- The headline measures at all sixteen grains.
-- uses: clean_bookings
SELECT
    coalesce(nullif(concat_ws(
        '+',
        if(grouping(booking_month) = 0, 'booking_month', NULL),
        if(grouping(mode) = 0, 'mode', NULL),
        if(grouping(channel) = 0, 'channel', NULL),
        if(grouping(customer_type) = 0, 'customer_type', NULL)
    ), ''), 'total') AS grain,
    booking_month, mode, channel, customer_type,
    count(*) AS bookings,
    count(DISTINCT customer_id) AS customers,
    avg(is_electronic::INT) AS automation_share,
    avg(first_time_right::INT) AS ftr_rate,
    avg(no_show::INT) AS no_show_rate,
    avg((amendment_count > 0)::INT) AS amendment_rate,
    avg(lead_time_days::DECIMAL(18, 6)) AS avg_lead_time_days
FROM clean_bookings
GROUP BY CUBE (booking_month, mode, channel, customer_type)
HAVING count(*) > 0
