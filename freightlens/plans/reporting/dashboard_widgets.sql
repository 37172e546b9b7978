-- The points of every widget, picked from the two dashboards.
-- uses: refresh_quality_dashboard, refresh_volume_dashboard
WITH figures AS (
    SELECT 'quality' AS dashboard, dataset, measure, item, NULL AS mode, value FROM refresh_quality_dashboard
    UNION ALL SELECT 'volume', dataset, measure, item, mode, value
    FROM refresh_volume_dashboard
    UNPIVOT INCLUDE NULLS (value FOR measure IN (bookings, total_weight_kg, avg_lead_time))
), widgets (widget, dataset, measure) AS (
    VALUES
        ('Right first time', 'summary', 'ftr_rate'),
        ('Booked electronically', 'summary', 'automation_share'),
        ('No-shows', 'summary', 'no_show_rate'),
        ('Right first time per channel', 'by_channel', 'ftr_rate'),
        ('Right first time per month', 'trend', 'ftr_rate'),
        ('Defects per category', 'defects', 'n'),
        ('Customs papers missing per channel', 'completeness', 'rate_missing_customs_doc'),
        ('Bookings', 'summary', 'bookings'),
        ('Weight in kg', 'summary', 'total_weight_kg'),
        ('Days of notice', 'summary', 'avg_lead_time'),
        ('Bookings per month and mode', 'mode_month', 'bookings'),
        ('Busiest lanes', 'lanes', 'bookings'),
        ('Bookings per lead-time bucket', 'velocity', 'bookings')
)
SELECT dashboard, widget, if(dataset = 'summary', NULL, item) AS x, mode AS series, value AS y
FROM widgets JOIN figures USING (dataset, measure)
UNION ALL SELECT dashboard, 'Channel details', item, measure, value
FROM figures
WHERE dataset = 'by_channel' AND measure IN ('bookings', 'ftr_rate', 'amendment_rate', 'no_show_rate')
UNION ALL SELECT dashboard, 'Lane details', item, measure, value
FROM figures
WHERE dataset = 'lanes' AND measure IN ('bookings', 'total_weight_kg')
