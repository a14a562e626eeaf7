-- The tasks issued, answered and open per channel and hour.
WITH tasks AS (
    SELECT notification_id, channel, attempt_num, min(ts) AS issued_at
    FROM delivery_commands
    GROUP BY ALL
), steps AS (
    SELECT channel, issued_at AS happened_at, true AS opens FROM tasks
    UNION ALL
    SELECT channel, greatest(issued_at, min(ts)), false
    FROM tasks JOIN delivery_results USING (notification_id, channel, attempt_num)
    GROUP BY notification_id, channel, attempt_num, issued_at
), hours AS (
    SELECT channel, time_bucket(INTERVAL 1 HOUR, happened_at) AS hour_start,
           count(*) FILTER (opens) AS issued, count(*) FILTER (NOT opens) AS answered
    FROM steps
    GROUP BY ALL
)
SELECT *,
       (sum(issued - answered) OVER (PARTITION BY channel ORDER BY hour_start))::BIGINT AS backlog
FROM hours
