-- Percentiles of the time from intake to queue per day and kind.
WITH timed AS (
    SELECT DISTINCT *, epoch_us(enqueued_at) - epoch_us(received_at) AS latency_us
    FROM notifications
    WHERE accepted AND enqueued_at >= received_at
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS utc_day, kind, count(*) AS measured,
       quantile_cont(latency_us, 0.95::DOUBLE) / 1000 AS p95_ms,
       quantile_cont(latency_us, 0.99::DOUBLE) / 1000 AS p99_ms,
       p95_ms <= 200 AS meets_target
FROM timed
GROUP BY utc_day, kind
