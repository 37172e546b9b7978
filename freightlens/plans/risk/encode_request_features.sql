-- What-if bookings under the vocabularies and scales of the history.
-- uses: risk_features, request_records
SELECT
    request_id,
    record_no,
    [term FOR term IN terms IF term IS NOT NULL] AS active_terms,
    COLUMNS('^z_')
FROM (
    SELECT
        request_id,
        record_no,
        [
            (SELECT 'mode=' || max(mode) FROM risk_features
                WHERE mode = coalesce(r.mode, 'AIR')),
            (SELECT 'channel=' || max(channel) FROM risk_features
                WHERE channel = coalesce(r.channel, 'FAX_OCR')),
            (SELECT 'customer_type=' || max(customer_type) FROM risk_features
                WHERE customer_type = coalesce(r.customer_type, 'HEALTHCARE')),
            (SELECT 'origin_hub=' || max(origin_hub) FROM risk_features
                WHERE origin_hub = coalesce(r.origin_hub, 'FRA')),
            (SELECT 'destination_hub=' || max(destination_hub) FROM risk_features
                WHERE destination_hub = coalesce(r.destination_hub, 'JFK')),
            (SELECT 'service_code=' || max(service_code) FROM risk_features
                WHERE service_code = coalesce(r.service_code, 'EXP-12'))
        ] AS terms,
        (coalesce(lead_time_days, 1.0) - (SELECT avg(lead_time_days) FROM risk_features))
            / (SELECT coalesce(nullif(stddev_pop(lead_time_days), 0), 1) FROM risk_features) AS z_lead_time_days,
        (coalesce(weight_kg, 12.0) - (SELECT avg(weight_kg) FROM risk_features))
            / (SELECT coalesce(nullif(stddev_pop(weight_kg), 0), 1) FROM risk_features) AS z_weight_kg,
        (coalesce(volume_m3, 0.08) - (SELECT avg(volume_m3) FROM risk_features))
            / (SELECT coalesce(nullif(stddev_pop(volume_m3), 0), 1) FROM risk_features) AS z_volume_m3,
        (coalesce(capacity_utilization, 0.5) - (SELECT avg(capacity_utilization) FROM risk_features))
            / (SELECT coalesce(nullif(stddev_pop(capacity_utilization), 0), 1) FROM risk_features)
            AS z_capacity_utilization,
        (coalesce(is_international, 1) - (SELECT avg(is_international) FROM risk_features))
            / (SELECT coalesce(nullif(stddev_pop(is_international), 0), 1) FROM risk_features) AS z_is_international
    FROM request_records AS r
)
