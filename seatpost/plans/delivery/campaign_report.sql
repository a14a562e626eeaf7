-- How often each campaign reached its users.
WITH audience AS (
    SELECT DISTINCT campaign_id, user_id, notification_id, received_at
    FROM notifications
    WHERE accepted AND kind = 'marketing' AND user_id IS NOT NULL AND campaign_id IS NOT NULL
), recipients AS (
    SELECT campaign_id, user_id, count(DISTINCT notification_id) AS asked,
           count(DISTINCT (notification_id, channel, attempt_num)) FILTER (result = 'SUCCESS')
               AS reached,
           min(received_at) AS first_at, max(received_at) AS last_at
    FROM audience LEFT JOIN delivery_results USING (notification_id)
    GROUP BY ALL
)
SELECT campaign_id, sum(asked)::BIGINT AS requests, count(*) AS audience,
       count(*) FILTER (reached = 0) AS missed, count(*) FILTER (reached = 1) AS reached_once,
       count(*) FILTER (reached > 1) AS reached_again,
       min(first_at) AS first_received_at, max(last_at) AS last_received_at
FROM recipients
GROUP BY campaign_id
