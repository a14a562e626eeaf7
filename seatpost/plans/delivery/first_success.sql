-- The first success of each notification, and how many other attempts succeeded.
SELECT notification_id, channel, attempt_num, provider, ts AS delivered_at,
       count(DISTINCT (channel, attempt_num)) OVER notification - 1 AS surplus_successes
FROM delivery_results
WHERE result = 'SUCCESS'
WINDOW notification AS (PARTITION BY notification_id)
QUALIFY seq = min(seq) OVER notification
