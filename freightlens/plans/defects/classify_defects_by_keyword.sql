-- Every defect reason with the category of its first matching keyword.
-- uses: clean_bookings
WITH categorised AS (
    SELECT
        record_id, booking_id, channel, mode, lane, defect_reason,
        CASE
            WHEN text LIKE '%hazmat%' THEN 'HAZMAT'
            WHEN text LIKE '%duplicate%' THEN 'DUPLICATE'
            WHEN text LIKE '%pickup window%' OR text LIKE '%cut-off%' THEN 'SCHEDULING'
            WHEN text LIKE '%customs%' OR text LIKE '%invoice%' OR text LIKE '%hs code%' OR text LIKE '%eori%'
                THEN 'CUSTOMS'
            WHEN text LIKE '%address%' OR text LIKE '%street%' OR text LIKE '%postal%' OR text LIKE '%consignee%'
                THEN 'ADDRESS'
            WHEN text LIKE '%weight%' OR text LIKE '%dimension%' OR text LIKE '%volumetric%' THEN 'WEIGHT_DIMS'
            WHEN text LIKE '%service%' THEN 'SERVICE_CODE'
            ELSE 'OTHER'
        END AS defect_category
    FROM (
        SELECT *, translate(defect_reason, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM clean_bookings
    )
    WHERE length(defect_reason) > 0
), remedies (defect_category, remediation) AS (
    VALUES
        ('ADDRESS', 'Ask the shipper for the consignee''s full postal address and correct the booking.'),
        ('CUSTOMS', 'Collect the missing or corrected customs papers before the goods are handed over.'),
        ('WEIGHT_DIMS', 'Weigh and measure the shipment again and rebook it with the true figures.'),
        ('SERVICE_CODE', 'Agree the service level with the customer and enter its code.'),
        ('DUPLICATE', 'Compare the booking with its twin and cancel the spare one.'),
        ('SCHEDULING', 'Move the pickup or the departure so that the cut-off can be met.'),
        ('HAZMAT', 'Hold the shipment until a complete dangerous goods declaration is on file.'),
        ('OTHER', 'Pass the booking to the booking desk for a manual check.')
)
SELECT * FROM categorised JOIN remedies USING (defect_category)
