-- Each rule that a column of a feed line breaks.
WITH checked AS (
    SELECT line_id,
           CASE WHEN flight_number IS NULL THEN 'NOT_NULL'
                WHEN length(flight_number) > 10 THEN 'LENGTH' END AS flight_number,
           CASE WHEN airline IS NULL THEN 'NOT_NULL'
                WHEN length(airline) > 100 THEN 'LENGTH' END AS airline,
           CASE WHEN origin IS NULL THEN 'NOT_NULL'
                WHEN length(origin) > 3 THEN 'LENGTH' END AS origin,
           CASE WHEN destination IS NULL THEN 'NOT_NULL'
                WHEN length(destination) > 3 THEN 'LENGTH' END AS destination,
           CASE WHEN departure_time IS NULL THEN 'NOT_NULL' END AS departure_time,
           CASE WHEN arrival_time IS NULL THEN 'NOT_NULL' END AS arrival_time,
           CASE WHEN departure_date IS NULL THEN 'NOT_NULL' END AS departure_date,
           CASE WHEN total_seats IS NULL THEN 'NOT_NULL'
                WHEN total_seats < 1 THEN 'RANGE' END AS total_seats,
           CASE WHEN available_seats IS NULL THEN 'NOT_NULL'
                WHEN available_seats < 0 THEN 'RANGE' END AS available_seats,
           CASE WHEN price IS NULL THEN 'NOT_NULL'
                WHEN price < 1 THEN 'RANGE' END AS price,
           CASE WHEN status IS NULL THEN 'NOT_NULL'
                WHEN status NOT IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED')
                THEN 'ENUM' END AS status
    FROM schedule_feed
)
SELECT line_id, column_name, broken_rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE broken_rule)
