-- The tasks that have no report by their deadline.
WITH tasks AS (
    SELECT notification_id, channel, attempt_num, min(ts) AS issued_at
    FROM delivery_commands
    GROUP BY ALL
)
SELECT *, issued_at + INTERVAL 30 SECOND AS deadline
FROM tasks t
WHERE NOT EXISTS (
    SELECT 1
    FROM delivery_results r
    WHERE r.notification_id = t.notification_id AND r.channel = t.channel
      AND r.attempt_num = t.attempt_num AND r.ts <= t.issued_at + INTERVAL 30 SECOND
)
