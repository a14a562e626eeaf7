-- Each user's latest saved settings.
WITH settings AS (
    SELECT *
    FROM preference_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) = 1
)
SELECT user_id, seq, changed_at,
       if(preferred_channel IN ('push', 'email', 'sms'), preferred_channel, NULL)
           AS preferred_channel,
       push_on IS NOT FALSE AS push_on, email_on IS NOT FALSE AS email_on,
       sms_on IS NOT FALSE AS sms_on, service_on IS NOT FALSE AS service_on,
       marketing_on IS NOT FALSE AS marketing_on
FROM settings
