-- Clean bookings with their lead-time bucket: one step further for each bound that is not undercut.
-- uses: clean_bookings
SELECT
    *,
    ['0_same_day', '1_1-3_days', '2_3-7_days', '3_1-2_weeks', '4_2wk_plus'][
        5 - len([bound FOR bound IN [1, 3, 7, 14] IF lead_time_days < bound])
    ] AS lead_bucket
FROM clean_bookings
