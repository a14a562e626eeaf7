-- Each business operation's attempts in order, with the reason for each.
WITH attempts AS (
    SELECT *
    FROM delivery_results
    QUALIFY seq = min(seq) OVER (PARTITION BY notification_id, channel, attempt_num)
)
SELECT correlation_id, row_number() OVER (PARTITION BY correlation_id ORDER BY seq) AS step_num,
       notification_id, channel, attempt_num, provider, result, return_code,
       CASE WHEN count(*) OVER earlier = 0 THEN 'FIRST'
            WHEN bool_or(result = 'SUCCESS') OVER earlier THEN 'AFTER_SUCCESS'
            WHEN last_value(channel) OVER earlier = channel THEN 'RETRY'
            ELSE 'FAILOVER' END AS reason
FROM attempts
JOIN (SELECT DISTINCT notification_id, correlation_id FROM notifications) USING (notification_id)
WHERE correlation_id IS NOT NULL
WINDOW earlier AS (PARTITION BY notification_id ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
