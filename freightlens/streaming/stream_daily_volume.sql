-- Once the stream has caught up, its table equals the daily mart.
-- uses: volume_daily_by_mode
SELECT * FROM volume_daily_by_mode
