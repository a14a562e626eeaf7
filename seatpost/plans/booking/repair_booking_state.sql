-- What the three repairs do to each booking id, with its faults before and after them.
WITH standing AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight,
           CASE WHEN id::VARCHAR NOT IN (SELECT booking_id FROM seat_reservations) THEN 'DROPPED'
                WHEN flight IN (SELECT f.id FROM flights f WHERE f.status = 'CANCELLED')
                THEN 'CANCELLED' END AS booking_action
    FROM bookings
    WHERE status = 'CONFIRMED'
), holds AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight,
           id > min(id) OVER (PARTITION BY booking_id) OR booking_id NOT IN (
               SELECT b.id::VARCHAR FROM standing b WHERE booking_action IS NULL
           ) AS released
    FROM seat_reservations
    WHERE status = 'ACTIVE'
), audited_bookings AS (
    SELECT *, unnest(if(booking_action IS NULL, [false, true], [false])) AS closing FROM standing
), audited_holds AS (
    SELECT *, unnest(if(released, [false], [false, true])) AS closing FROM holds
), audits AS (
    SELECT coalesce(b.id::VARCHAR, h.booking_id) AS booking_id, closing,
           coalesce(any_value(booking_action), 'NONE') AS booking_action,
           any_value(total_price) FILTER (booking_action = 'CANCELLED') AS refund,
           count(*) FILTER (released) AS holds_released,
           coalesce(sum(seat_count) FILTER (released), 0)::BIGINT AS seats_released,
           concat_ws(
               ',',
               if(count(h.id) > 1, 'DUPLICATE_HOLD', NULL),
               if(bool_or(coalesce(b.flight <> h.flight, b.flight_id <> h.flight_id)),
                  'FLIGHT_MISMATCH', NULL),
               if(count(h.id) = 0, 'MISSING_HOLD', NULL),
               if(count(b.id) = 0, 'ORPHAN_HOLD', NULL),
               if(bool_or(b.seats <> h.seat_count), 'SEAT_MISMATCH', NULL),
               if(count(b.id) > count(bf.id) OR count(h.id) > count(hf.id), 'UNKNOWN_FLIGHT', NULL)
           ) AS faults
    FROM (SELECT *, id::VARCHAR AS booking_id FROM audited_bookings) b
    FULL JOIN audited_holds h USING (booking_id, closing)
    LEFT JOIN flights bf ON bf.id = b.flight
    LEFT JOIN flights hf ON hf.id = h.flight
    GROUP BY 1, 2
)
SELECT booking_id, opening.booking_action, opening.refund, opening.holds_released,
       opening.seats_released, opening.faults AS faults_before,
       coalesce(remaining.faults, '') AS faults_after
FROM (FROM audits WHERE NOT closing) opening
LEFT JOIN (FROM audits WHERE closing) remaining USING (booking_id)
WHERE opening.faults <> '' OR opening.booking_action <> 'NONE' OR opening.holds_released > 0
