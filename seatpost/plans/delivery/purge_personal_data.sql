-- How many rows of each table and day are kept and purged.
WITH known AS (
    SELECT DISTINCT notification_id, received_at FROM notifications
), dated AS (
    SELECT 'notifications' AS table_name, received_at AS own, received_at AS deciding
    FROM notifications
    UNION ALL
    SELECT 'delivery_commands', ts, coalesce(received_at, ts)
    FROM delivery_commands LEFT JOIN known USING (notification_id)
    UNION ALL
    SELECT 'delivery_results', ts, coalesce(received_at, ts)
    FROM delivery_results LEFT JOIN known USING (notification_id)
)
SELECT table_name, CAST(timezone('UTC', own) AS DATE) AS utc_day,
       count(*) FILTER (deciding >= TIMESTAMPTZ '2025-01-31 00:00:00+00') AS kept_rows,
       count(*) FILTER (deciding < TIMESTAMPTZ '2025-01-31 00:00:00+00') AS purged_rows
FROM dated
GROUP BY ALL
