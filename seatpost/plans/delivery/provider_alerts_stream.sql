-- The hours, sliding by quarters, in which at least half of a provider's attempts failed.
WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM delivery_results
    WHERE provider IS NOT NULL
), tries AS (
    SELECT window_start, provider, bool_or(result = 'SUCCESS') AS succeeded
    FROM placed
    GROUP BY window_start, provider, notification_id, channel, attempt_num
)
SELECT window_start, provider, count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures
FROM tries
GROUP BY window_start, provider
HAVING attempts >= 5 AND 2 * failures >= attempts
