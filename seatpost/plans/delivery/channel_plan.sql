-- The ranked channels of each notification that is to be delivered.
WITH settings AS (
    SELECT *
    FROM preference_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) = 1
), eligible AS (
    SELECT DISTINCT notification_id, kind,
           list_filter(
               if(preferred_channel = 'email', ['email', 'push', 'sms'], ['push', 'email', 'sms']),
               lambda c: (CASE c WHEN 'push' THEN push_on WHEN 'email' THEN email_on
                                 ELSE sms_on END) IS NOT FALSE
           ) AS channels_on
    FROM notifications LEFT JOIN settings USING (user_id)
    WHERE accepted AND user_id IS NOT NULL
      AND (kind = 'transactional' OR kind = 'service' AND service_on IS NOT FALSE
           OR kind = 'marketing' AND marketing_on IS NOT FALSE)
), planned AS (
    SELECT notification_id, generate_subscripts(channels_on, 1)::INT AS plan_rank,
           unnest(channels_on) AS channel, false AS forced
    FROM eligible
    UNION ALL
    SELECT notification_id, 1, 'push', true
    FROM eligible
    WHERE kind = 'transactional' AND len(channels_on) = 0
)
SELECT notification_id, plan_rank, channel, forced
FROM planned
