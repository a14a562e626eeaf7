-- Each provider's day, beside its past week.
WITH attempts AS (
    SELECT *
    FROM delivery_results
    QUALIFY seq = min(seq) OVER (PARTITION BY notification_id, channel, attempt_num)
), tasks AS (
    SELECT notification_id, channel, attempt_num, min(ts) AS issued_at
    FROM delivery_commands
    GROUP BY ALL
), days AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS utc_day, channel, provider, count(*) AS attempts,
           count(*) FILTER (result = 'FAIL') AS failures,
           count(*) FILTER (ts > issued_at + INTERVAL 30 SECOND) AS slow_replies
    FROM attempts LEFT JOIN tasks USING (notification_id, channel, attempt_num)
    GROUP BY ALL
)
SELECT d.*, d.failures / d.attempts AS failure_rate,
       sum(w.failures) / sum(w.attempts) AS week_failure_rate
FROM days d
JOIN days w ON w.channel = d.channel AND w.provider IS NOT DISTINCT FROM d.provider
     AND w.utc_day BETWEEN d.utc_day - 6 AND d.utc_day
GROUP BY ALL
