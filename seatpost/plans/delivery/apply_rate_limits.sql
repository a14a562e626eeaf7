-- Each message's place within its sender's minute, against the quota of its kind.
SELECT notification_id, list_position(['transactional', 'service', 'marketing'], kind) AS priority,
       time_bucket(INTERVAL 1 MINUTE, received_at) AS window_start,
       row_number() OVER (PARTITION BY sender, kind, window_start
                          ORDER BY received_at, notification_id) AS slot_num,
       kind = 'service' AND slot_num > 100 OR kind = 'marketing' AND slot_num > 20 AS over_limit
FROM (SELECT DISTINCT * FROM notifications)
WHERE accepted AND kind IN ('transactional', 'service', 'marketing')
