-- Accepted transactional notifications without any success.
SELECT notification_id, correlation_id, user_id, received_at,
       count(DISTINCT (channel, attempt_num)) FILTER (seq IS NOT NULL) AS attempts,
       count(DISTINCT channel) AS channels_tried,
       last(channel ORDER BY seq) AS last_channel,
       last(return_code ORDER BY seq) AS last_return_code
FROM notifications LEFT JOIN delivery_results USING (notification_id)
WHERE accepted AND kind = 'transactional'
GROUP BY notification_id, correlation_id, user_id, received_at
HAVING count(*) FILTER (result = 'SUCCESS') = 0
