-- Each notification's first channel, passing over those whose main provider is under an alert.
WITH settings AS (
    SELECT *
    FROM preference_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) = 1
), eligible AS (
    SELECT DISTINCT notification_id, kind,
           time_bucket(INTERVAL 15 MINUTE, received_at) - INTERVAL 1 HOUR AS window_start,
           list_filter(
               if(preferred_channel = 'email', ['email', 'push', 'sms'], ['push', 'email', 'sms']),
               lambda c: (CASE c WHEN 'push' THEN push_on WHEN 'email' THEN email_on
                                 ELSE sms_on END) IS NOT FALSE
           ) AS channels_on,
           if(kind = 'transactional' AND len(channels_on) = 0, ['push'], channels_on) AS channels
    FROM notifications LEFT JOIN settings USING (user_id)
    WHERE accepted AND user_id IS NOT NULL
      AND (kind = 'transactional' OR kind = 'service' AND service_on IS NOT FALSE
           OR kind = 'marketing' AND marketing_on IS NOT FALSE)
), planned AS (
    SELECT *, generate_subscripts(channels, 1) AS plan_rank, unnest(channels) AS channel
    FROM eligible
), placed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM delivery_results
    WHERE provider IS NOT NULL
), tries AS (
    SELECT window_start, provider, channel, bool_or(result = 'SUCCESS') AS succeeded
    FROM placed
    GROUP BY window_start, provider, notification_id, channel, attempt_num
), alerts AS (
    SELECT window_start, provider
    FROM tries
    GROUP BY ALL
    HAVING count(*) >= 5 AND 2 * count(*) FILTER (NOT succeeded) >= count(*)
), main_providers AS (
    SELECT window_start, channel, provider
    FROM tries
    GROUP BY window_start, channel, provider
    QUALIFY row_number() OVER (
        PARTITION BY window_start, channel ORDER BY count(*) DESC, provider
    ) = 1
), choices AS (
    SELECT notification_id, arg_min(channel, plan_rank) AS planned_channel,
           any_value(provider) FILTER (plan_rank = 1) AS down_provider,
           arg_min(channel, plan_rank) FILTER (
               provider IS NULL AND (plan_rank = 1 OR channel <> 'sms' OR kind = 'transactional')
           ) AS usable
    FROM planned
    LEFT JOIN (FROM main_providers JOIN alerts USING (window_start, provider))
        USING (window_start, channel)
    GROUP BY notification_id
)
SELECT notification_id, planned_channel, coalesce(usable, planned_channel) AS channel,
       CASE WHEN down_provider IS NULL THEN 'PLANNED'
            WHEN usable IS NULL THEN 'NO_ALTERNATIVE' ELSE 'REROUTED' END AS routing,
       down_provider
FROM choices
