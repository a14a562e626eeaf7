-- The distinct requests of each minute and kind.
SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS window_start, kind, count(*) AS requests,
       count(*) FILTER (NOT accepted) AS refused, count(*) / 60 AS per_second
FROM (SELECT DISTINCT * FROM notifications)
GROUP BY ALL
