-- Attempts by channel, result and return code, with subtotals.
WITH attempts AS (
    SELECT *
    FROM delivery_results
    QUALIFY seq = min(seq) OVER (PARTITION BY notification_id, channel, attempt_num)
)
SELECT (grouping(channel) + grouping(result) + grouping(return_code))::INT AS rollup_level,
       channel, result, return_code, count(*) AS attempts,
       count(DISTINCT notification_id) AS notification_count,
       count(*) FILTER (failed AND retryable) AS retryable_failures
FROM (SELECT *, result = 'FAIL' AS failed FROM attempts)
GROUP BY ROLLUP (channel, result, return_code)
