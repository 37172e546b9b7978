-- The ids on which the store and the history disagree.
-- uses: stored_bookings, wanted_bookings
SELECT
    booking_id,
    'stale' AS status,
    flatten([
        if(w.booking_ts IS DISTINCT FROM s.booking_ts, ['booking_ts'], []),
        if(w.mode IS DISTINCT FROM s.mode, ['mode'], []),
        if(w.channel IS DISTINCT FROM s.channel, ['channel'], []),
        if(w.is_electronic IS DISTINCT FROM s.is_electronic, ['is_electronic'], []),
        if(w.customer_type IS DISTINCT FROM s.customer_type, ['customer_type'], []),
        if(w.lane IS DISTINCT FROM s.lane, ['lane'], []),
        if(w.is_international IS DISTINCT FROM s.is_international, ['is_international'], []),
        if(w.weight_kg IS DISTINCT FROM s.weight_kg, ['weight_kg'], []),
        if(w.capacity_utilization IS DISTINCT FROM s.capacity_utilization, ['capacity_utilization'], []),
        if(w.lead_time_days IS DISTINCT FROM s.lead_time_days, ['lead_time_days'], []),
        if(w.first_time_right IS DISTINCT FROM s.first_time_right, ['first_time_right'], []),
        if(w.amendment_count IS DISTINCT FROM s.amendment_count, ['amendment_count'], []),
        if(w.no_show IS DISTINCT FROM s.no_show, ['no_show'], [])
    ]) AS differing_columns
FROM wanted_bookings AS w JOIN stored_bookings AS s USING (booking_id)
WHERE len(differing_columns) > 0
UNION ALL SELECT booking_id, 'missing', [] FROM wanted_bookings ANTI JOIN stored_bookings USING (booking_id)
UNION ALL SELECT booking_id, 'orphaned', [] FROM stored_bookings ANTI JOIN wanted_bookings USING (booking_id)
