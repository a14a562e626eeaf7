-- Each call as its deciding attempt.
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
SELECT call_id, client_id, rpc, code AS final_code, ts AS finished_at, used::INT AS attempts_used,
       [0, 100, 300][used] AS backoff_ms,
       CASE WHEN code = 'OK' THEN 200 WHEN code = 'UNAVAILABLE' THEN 503
            WHEN code = 'RESOURCE_EXHAUSTED' AND rpc = 'ReserveSeats' THEN 409
            ELSE 500 END AS http_status
FROM calls
