-- Runs of at least five transiently failed calls of one client.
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
), numbered AS (
    SELECT *,
           count(*) FILTER (code = 'OK') OVER (PARTITION BY client_id ORDER BY seq) AS run,
           count(*) FILTER (code = 'OK') OVER (PARTITION BY client_id) AS last_run
    FROM calls
)
SELECT client_id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(ts, seq) AS started_at,
       arg_max(ts, seq) AS ended_at, count(*) AS failures, run < last_run AS recovered
FROM numbered
WHERE transient
GROUP BY client_id, run, last_run
HAVING count(*) >= 5
