-- Each create, decided by stepping through every flight's requests in order.
WITH RECURSIVE creates AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM booking_commands
    WHERE op = 'create'
), screened AS MATERIALIZED (
    SELECT seq, booking_id, flight, seat_count, available_seats,
           price::HUGEINT * seat_count AS total,
           CASE WHEN flight IS NULL THEN 'INVALID_ID'
                WHEN f.id IS NULL THEN 'NOT_FOUND'
                WHEN f.status <> 'SCHEDULED' THEN 'NOT_SCHEDULED'
                WHEN coalesce(seat_count, 0) < 1 OR total > 9223372036854775807
                     OR length(flight_id) > 100 OR length(passenger_name) > 100
                     OR length(passenger_email) > 100 THEN 'CONSTRAINT_VIOLATION'
                WHEN booking_id IN (SELECT id FROM bookings)
                     OR seq > min(seq) OVER (PARTITION BY booking_id)
                     OR booking_id::VARCHAR IN (
                         SELECT booking_id FROM seat_reservations WHERE status = 'ACTIVE'
                     ) THEN 'ALREADY_EXISTS'
           END AS refusal
    FROM creates LEFT JOIN flights f ON f.id = flight
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY flight ORDER BY seq) AS turn
    FROM screened
    WHERE refusal IS NULL
), walk AS (
    SELECT flight, 0::BIGINT AS turn, NULL::BIGINT AS seq, false AS fits,
           available_seats::BIGINT AS seats_left
    FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT q.flight, q.turn, q.seq, q.seat_count <= w.seats_left,
           w.seats_left - if(q.seat_count <= w.seats_left, q.seat_count, 0)
    FROM walk w JOIN queue q ON q.flight = w.flight AND q.turn = w.turn + 1
)
SELECT seq, booking_id,
       coalesce(refusal, if(fits, 'OK', 'RESOURCE_EXHAUSTED')) AS outcome,
       CASE outcome WHEN 'OK' THEN 200 WHEN 'NOT_SCHEDULED' THEN 400
                    WHEN 'RESOURCE_EXHAUSTED' THEN 409 ELSE 500 END AS http_status,
       if(fits, total, NULL)::BIGINT AS total_price,
       if(fits, seats_left, NULL) AS seats_left
FROM screened LEFT JOIN walk USING (seq)
