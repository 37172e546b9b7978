-- Size, date range, rates, channel mix and mode counts of all raw records.
-- uses: typed_bookings
WITH overall AS (
    SELECT
        count(*)::DOUBLE AS "rows",
        round(avg(first_time_right::INT)::DECIMAL(38, 12), 3)::DOUBLE AS ftr_rate,
        round(avg((amendment_count > 0)::INT)::DECIMAL(38, 12), 3)::DOUBLE AS amendment_rate,
        round(avg(cancelled::INT)::DECIMAL(38, 12), 3)::DOUBLE AS cancel_rate,
        round(avg(no_show::INT)::DECIMAL(38, 12), 3)::DOUBLE AS no_show_rate,
        round(avg((coalesce(defect_reason, '') <> '')::INT)::DECIMAL(38, 12), 3)::DOUBLE AS defect_text_rate
    FROM typed_bookings
)
SELECT measure, 'all' AS item, value, NULL::TIMESTAMP AS moment
FROM overall UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL SELECT 'first_booking', 'all', NULL, min(booking_ts) FROM typed_bookings
UNION ALL SELECT 'last_booking', 'all', NULL, max(booking_ts) FROM typed_bookings
UNION ALL SELECT 'channel_ftr_rate', channel, round(avg(first_time_right::INT)::DECIMAL(38, 12), 3)::DOUBLE, NULL
    FROM typed_bookings WHERE channel IS NOT NULL GROUP BY channel
UNION ALL SELECT 'channel_share', channel, round((count(*) / sum(count(*)) OVER ())::DECIMAL(38, 12), 3)::DOUBLE, NULL
    FROM typed_bookings WHERE channel IS NOT NULL GROUP BY channel
UNION ALL SELECT 'mode_rows', mode, count(*), NULL FROM typed_bookings WHERE mode IS NOT NULL GROUP BY mode
