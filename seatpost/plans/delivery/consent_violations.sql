-- Channels commanded against the settings in force when the request came in.
WITH in_force AS (
    SELECT notification_id, n.user_id, kind,
           push_on IS NOT FALSE AS push, email_on IS NOT FALSE AS email, sms_on IS NOT FALSE AS sms,
           service_on IS NOT FALSE AS service, marketing_on IS NOT FALSE AS marketing
    FROM notifications n
    LEFT JOIN preference_changes p ON p.user_id = n.user_id AND changed_at <= received_at
    WHERE n.user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY notification_id ORDER BY changed_at DESC, seq DESC) = 1
), starts AS (
    SELECT notification_id, channel, min(ts) AS first_issued_at,
           min(min(ts)) FILTER (channel = 'push') OVER (PARTITION BY notification_id) AS push_at,
           min(min(ts)) FILTER (channel = 'email') OVER (PARTITION BY notification_id) AS email_at
    FROM delivery_commands
    GROUP BY notification_id, channel
), checked AS (
    SELECT *, unnest([
        if(kind = 'service' AND NOT service OR kind = 'marketing' AND NOT marketing,
           'KIND_OFF', NULL),
        if(channel = 'push' AND NOT push AND (kind IS DISTINCT FROM 'transactional' OR email OR sms)
           OR channel = 'email' AND NOT email OR channel = 'sms' AND NOT sms,
           'CHANNEL_OFF', NULL),
        if(channel = 'sms' AND (push AND (push_at IS NULL OR push_at > first_issued_at)
                                OR email AND (email_at IS NULL OR email_at > first_issued_at)),
           'SMS_TOO_EARLY', NULL)
    ]) AS violation
    FROM in_force JOIN starts USING (notification_id)
)
SELECT notification_id, channel, violation, user_id, first_issued_at
FROM checked
WHERE violation IS NOT NULL
