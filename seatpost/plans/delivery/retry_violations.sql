-- Tasks issued after a success, after a permanent failure, or beyond the cap.
WITH tasks AS (
    SELECT notification_id, channel, attempt_num, min(ts) AS issued_at
    FROM delivery_commands
    GROUP BY ALL
), checked AS (
    SELECT t.notification_id, t.channel, t.attempt_num, issued_at, unnest([
        if(bool_or(result = 'SUCCESS' AND (r.channel <> t.channel
                                           OR r.attempt_num <> t.attempt_num)),
           'AFTER_SUCCESS', NULL),
        if(bool_or(result = 'FAIL' AND retryable IS NOT TRUE
                   AND r.channel = t.channel AND r.attempt_num < t.attempt_num),
           'AFTER_PERMANENT_FAIL', NULL),
        if(t.attempt_num > 3, 'OVER_CAP', NULL)
    ]) AS violation
    FROM tasks t
    LEFT JOIN delivery_results r ON r.notification_id = t.notification_id AND r.ts < issued_at
    GROUP BY t.notification_id, t.channel, t.attempt_num, issued_at
)
SELECT notification_id, channel, attempt_num, violation, issued_at
FROM checked
WHERE violation IS NOT NULL
