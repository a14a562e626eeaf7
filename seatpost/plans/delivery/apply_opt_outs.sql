-- The notifications whose kind their user has not turned off.
WITH settings AS (
    SELECT *
    FROM preference_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) = 1
)
SELECT n.*
FROM notifications n LEFT JOIN settings s ON s.user_id = n.user_id
WHERE (kind = 'service' AND NOT service_on OR kind = 'marketing' AND NOT marketing_on) IS NOT TRUE
