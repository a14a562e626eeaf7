-- Where each planned notification stands after all its reports.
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
), failures AS (
    SELECT notification_id, channel, count(DISTINCT attempt_num) AS failed,
           max(attempt_num) AS last_attempt,
           bool_or(retryable IS NOT TRUE) OR failed >= 3 AS exhausted
    FROM delivery_results
    WHERE result = 'FAIL'
    GROUP BY notification_id, channel
), deliveries AS (
    SELECT *
    FROM delivery_results
    WHERE result = 'SUCCESS'
    QUALIFY seq = min(seq) OVER (PARTITION BY notification_id)
), turns AS (
    SELECT notification_id, list(channel ORDER BY plan_rank) AS channels,
           min(plan_rank) FILTER (exhausted IS NOT TRUE) AS turn
    FROM planned LEFT JOIN failures USING (notification_id, channel)
    GROUP BY notification_id
)
SELECT notification_id,
       CASE WHEN d.seq IS NOT NULL THEN 'DELIVERED' WHEN turn IS NULL THEN 'EXHAUSTED'
            WHEN turn = 1 THEN 'PENDING' ELSE upper(channels[turn - 1]) || '_FAILED' END AS state,
       coalesce(d.channel, channels[turn]) AS channel
FROM turns LEFT JOIN deliveries d USING (notification_id)
