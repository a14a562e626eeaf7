-- Each day's twenty most requested flights.
WITH asked AS (
    SELECT DISTINCT seq, CAST(timezone('UTC', ts) AS DATE) AS utc_day,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM booking_commands
    WHERE op IN ('create', 'reserve')
)
SELECT utc_day, flight AS flight_id, count(*) AS requests,
       (sum(count(*)) OVER (PARTITION BY utc_day))::BIGINT AS day_requests
FROM asked
WHERE flight IS NOT NULL
GROUP BY utc_day, flight
QUALIFY row_number() OVER (PARTITION BY utc_day ORDER BY count(*) DESC, flight) <= 20
