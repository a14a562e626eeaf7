-- Per route, the searches that found no flight or no bookable one.
WITH searches AS (
    SELECT DISTINCT seq, params.origin, params.destination,
           try_cast(params.departure_date AS DATE) AS departure_date
    FROM api_requests
    WHERE http_method = 'GET' AND url_path = '/flights'
      AND params.origin IS NOT NULL AND params.destination IS NOT NULL
      AND (params.departure_date IS NULL
           OR regexp_full_match(params.departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(params.departure_date AS DATE) IS NOT NULL)
), answered AS (
    SELECT seq, s.origin, s.destination, count(f.id) AS hits,
           min(price) FILTER (status = 'SCHEDULED' AND available_seats > 0) AS best_price
    FROM searches s
    LEFT JOIN flights f ON f.origin = s.origin AND f.destination = s.destination
         AND f.departure_date = coalesce(s.departure_date, f.departure_date)
    GROUP BY ALL
)
SELECT origin, destination, count(*) AS searches,
       count(*) FILTER (hits = 0) AS no_flight,
       count(*) FILTER (hits > 0 AND best_price IS NULL) AS none_bookable,
       (no_flight + none_bookable) / count(*) AS unmet_share,
       min(best_price) AS lowest_price
FROM answered
GROUP BY origin, destination
