-- The initial contents of the store, with times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(booking_ts)) AS booking_ts) FROM booking_store
