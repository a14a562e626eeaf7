-- Each day's share of deliveries by SMS.
WITH deliveries AS (
    SELECT *
    FROM delivery_results
    WHERE result = 'SUCCESS'
    QUALIFY seq = min(seq) OVER (PARTITION BY notification_id)
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS utc_day, count(*) AS deliveries,
       count(*) FILTER (channel = 'sms') AS sms_deliveries,
       sms_deliveries / count(*) AS sms_share, 20 * sms_deliveries > count(*) AS alert
FROM deliveries
GROUP BY utc_day
