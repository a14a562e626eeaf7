-- Percentiles of the time from intake to delivery per kind and channel.
WITH deliveries AS (
    SELECT *
    FROM delivery_results
    WHERE result = 'SUCCESS'
    QUALIFY seq = min(seq) OVER (PARTITION BY notification_id)
), timed AS (
    SELECT DISTINCT notification_id, kind, channel,
           epoch_us(ts) - epoch_us(received_at) AS latency_us
    FROM notifications JOIN deliveries USING (notification_id)
    WHERE accepted AND ts >= received_at
)
SELECT kind, channel, count(*) AS measured,
       quantile_cont(latency_us, 0.5::DOUBLE) / 1000 AS p50_ms,
       quantile_cont(latency_us, 0.95::DOUBLE) / 1000 AS p95_ms,
       quantile_cont(latency_us, 0.99::DOUBLE) / 1000 AS p99_ms,
       max(latency_us) / 1000 AS max_ms
FROM timed
GROUP BY kind, channel
