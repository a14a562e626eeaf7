-- Each flight's seats from the opening stock that its holds imply to the stored value.
WITH holds AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM seat_reservations
), totals AS (
    SELECT f.id, total_seats, available_seats::BIGINT AS closing_seats,
           coalesce(sum(seat_count), 0)::BIGINT AS reserved_seats,
           coalesce(sum(seat_count) FILTER (h.status <> 'ACTIVE'), 0)::BIGINT AS returned_seats
    FROM flights f LEFT JOIN holds h ON flight = f.id
    GROUP BY ALL
)
SELECT id AS flight_id, closing_seats + reserved_seats - returned_seats AS opening_seats,
       reserved_seats, returned_seats, closing_seats, opening_seats > total_seats AS overcommitted
FROM totals
