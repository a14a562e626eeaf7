-- When each SMS task leaves a queue that lets one go per second, stepped task by task.
WITH RECURSIVE tasks AS (
    SELECT notification_id, channel, attempt_num, min(ts) AS issued_at
    FROM delivery_commands
    GROUP BY ALL
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY issued_at, notification_id, attempt_num) AS place
    FROM tasks
    WHERE channel = 'sms'
), sent AS (
    SELECT place, issued_at AS send_at FROM queue WHERE place = 1
    UNION ALL
    SELECT q.place, greatest(q.issued_at, s.send_at + INTERVAL 1 SECOND)
    FROM sent s JOIN queue q ON q.place = s.place + 1
)
SELECT notification_id, attempt_num, issued_at, send_at,
       epoch_us(send_at) - epoch_us(issued_at) AS delay_us
FROM queue JOIN sent USING (place)
