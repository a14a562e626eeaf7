-- Each flight's availability after each of its active holds.
WITH holds AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM seat_reservations
    WHERE status = 'ACTIVE'
)
SELECT h.id AS hold_id, f.id AS flight_id,
       row_number() OVER (PARTITION BY f.id ORDER BY h.id) AS entry_num, seat_count,
       (available_seats - seat_count
        + sum(seat_count) OVER (PARTITION BY f.id ORDER BY h.id DESC))::BIGINT AS seats_after
FROM holds h JOIN flights f ON f.id = flight
