-- The raw records that break a quality rule.
-- uses: typed_bookings
SELECT
    record_id,
    booking_id,
    source_file,
    if(booking_id IS NULL, ['valid_booking_id'], [])
        || if(departure_ts < booking_ts, ['valid_timestamps'], [])
        || if(weight_kg < 0, ['non_negative_weight'], []) AS failed_rules,
    if(booking_id IS NULL, 'dropped', 'kept') AS action
FROM typed_bookings
WHERE len(failed_rules) > 0
