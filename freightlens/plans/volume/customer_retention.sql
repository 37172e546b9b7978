-- How many of each month's new customers book in later months.
-- uses: clean_bookings
WITH starts AS (
    SELECT customer_id, min(booking_month) AS first_month, count(*) OVER (PARTITION BY first_month) AS cohort_size
    FROM clean_bookings
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    first_month,
    booking_month,
    count(DISTINCT customer_id) AS customers,
    count(*) AS bookings,
    customers / max(cohort_size) AS retention
FROM clean_bookings JOIN starts USING (customer_id)
WHERE booking_month IS NOT NULL
GROUP BY first_month, booking_month
