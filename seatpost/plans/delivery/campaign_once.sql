-- The message still due to each willing user whom a campaign has not reached.
WITH settings AS (
    SELECT *
    FROM preference_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) = 1
), audience AS (
    SELECT DISTINCT campaign_id, user_id, notification_id, received_at
    FROM notifications
    WHERE accepted AND kind = 'marketing' AND user_id IS NOT NULL AND campaign_id IS NOT NULL
)
SELECT campaign_id, user_id,
       first(a.notification_id ORDER BY received_at, a.notification_id) AS notification_id,
       count(*) AS requests
FROM audience a LEFT JOIN settings USING (user_id)
WHERE marketing_on IS NOT FALSE
GROUP BY campaign_id, user_id
HAVING NOT bool_or(
    a.notification_id IN (SELECT r.notification_id FROM delivery_results r WHERE result = 'SUCCESS')
)
