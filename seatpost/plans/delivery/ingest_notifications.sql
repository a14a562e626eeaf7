-- What the intake decides for each request.
WITH settings AS (
    SELECT *
    FROM preference_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) = 1
), decided AS (
    SELECT DISTINCT notification_id,
           list_position(['transactional', 'service', 'marketing'], kind) AS urgency,
           list_filter(
               if(preferred_channel = 'email', ['email', 'push', 'sms'], ['push', 'email', 'sms']),
               lambda c: (CASE c WHEN 'push' THEN push_on WHEN 'email' THEN email_on
                                 ELSE sms_on END) IS NOT FALSE
           ) AS channels_on,
           CASE WHEN NOT accepted THEN 'REFUSED'
                WHEN user_id IS NULL OR urgency IS NULL THEN 'INVALID'
                WHEN kind = 'service' AND NOT service_on
                     OR kind = 'marketing' AND NOT marketing_on THEN 'OPTED_OUT'
                WHEN urgency > 1 AND NOT push_on AND NOT email_on AND NOT sms_on THEN 'NO_CHANNEL'
                ELSE 'PENDING' END AS outcome
    FROM notifications LEFT JOIN settings USING (user_id)
)
SELECT notification_id, outcome,
       if(outcome = 'PENDING', coalesce(channels_on[1], 'push'), NULL) AS first_channel,
       'delivery.' || first_channel AS topic,
       if(outcome = 'PENDING', urgency, NULL) AS priority
FROM decided
