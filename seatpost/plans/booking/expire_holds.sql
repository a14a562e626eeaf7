-- Each flight after sweeping the holds that have expired.
WITH holds AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM seat_reservations
    WHERE status = 'ACTIVE'
), checked AS (
    SELECT *, expires_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS due FROM holds
)
SELECT f.id AS flight_id,
       count(*) FILTER (due) AS expired_holds,
       coalesce(sum(seat_count) FILTER (due), 0)::BIGINT AS seats_returned,
       count(*) FILTER (NOT due) AS active_holds,
       f.available_seats + seats_returned AS available_seats
FROM flights f LEFT JOIN checked ON flight = f.id
GROUP BY f.id, f.available_seats
