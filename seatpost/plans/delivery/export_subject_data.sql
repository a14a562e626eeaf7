-- Each user's retained records in order of time.
WITH kept AS (
    SELECT *
    FROM notifications
    WHERE user_id IS NOT NULL AND received_at >= TIMESTAMPTZ '2025-01-31 00:00:00+00'
), records AS (
    SELECT user_id, 'settings' AS record_type, seq AS record_id, changed_at AS recorded_at,
           preferred_channel AS detail
    FROM preference_changes
    UNION
    SELECT user_id, 'notification', notification_id, received_at, message FROM kept
    UNION
    SELECT user_id, 'report', seq, ts, channel
    FROM delivery_results JOIN kept USING (notification_id)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY recorded_at, record_type, record_id)
           AS record_num,
       record_type, record_id, recorded_at, detail
FROM records
