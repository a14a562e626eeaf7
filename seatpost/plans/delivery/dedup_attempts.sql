-- The first report of each attempt.
SELECT notification_id, channel, attempt_num, seq, ts, provider, result, return_code, retryable,
       count(*) OVER attempt AS reports, count(DISTINCT result) OVER attempt > 1 AS conflicting
FROM delivery_results
WINDOW attempt AS (PARTITION BY notification_id, channel, attempt_num)
QUALIFY seq = min(seq) OVER attempt
