-- Every figure of the quality dashboard.
-- uses: kpi_summary, quality_by_channel, quality_monthly_trend, completeness_breakdown, defect_category_totals
SELECT 'summary' AS dataset, 'all' AS item, measure, value
FROM kpi_summary UNPIVOT INCLUDE NULLS (value FOR measure IN (ftr_rate, automation_share, amendment_rate, no_show_rate))
UNION ALL SELECT 'by_channel', channel, measure, value
FROM quality_by_channel UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (channel, is_electronic))))
UNION ALL SELECT 'trend', strftime(booking_month, '%Y-%m'), measure, value
FROM quality_monthly_trend UNPIVOT INCLUDE NULLS (value FOR measure IN (ftr_rate, electronic_share, no_show_rate))
UNION ALL SELECT 'completeness', channel, measure, value
FROM completeness_breakdown UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^rate_')))
UNION ALL SELECT 'defects', defect_category, 'n', n FROM defect_category_totals
