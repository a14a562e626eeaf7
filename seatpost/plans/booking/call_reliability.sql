-- How the calls of each operation and hour ended.
WITH allowed AS (
    SELECT *, code IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED') AS transient,
           row_number() OVER (PARTITION BY call_id ORDER BY attempt_num, seq) AS used
    FROM (SELECT DISTINCT * FROM call_attempts)
    QUALIFY used <= 3
), calls AS (
    SELECT *
    FROM allowed
    QUALIFY used = coalesce(min(used) FILTER (NOT transient) OVER (PARTITION BY call_id),
                            max(used) OVER (PARTITION BY call_id))
)
SELECT rpc, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS calls,
       count(*) FILTER (code = 'OK') AS ok_calls,
       count(*) FILTER (code = 'OK' AND used > 1) AS saved_by_retry,
       count(*) FILTER (transient) AS transient_failures,
       count(*) FILTER (code <> 'OK' AND NOT transient) AS other_errors,
       avg(used) AS mean_attempts
FROM calls
GROUP BY ALL
