-- Each way in which a booking id's confirmed booking and active holds disagree.
WITH standing AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM bookings
    WHERE status = 'CONFIRMED'
), holds AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM seat_reservations
    WHERE status = 'ACTIVE'
), checked AS (
    SELECT coalesce(b.id::VARCHAR, h.booking_id) AS booking_id, count(h.id) AS active_holds,
           unnest([
               if(count(h.id) = 0, 'MISSING_HOLD', NULL),
               if(count(b.id) = 0, 'ORPHAN_HOLD', NULL),
               if(count(h.id) > 1, 'DUPLICATE_HOLD', NULL),
               if(bool_or(b.seats <> h.seat_count), 'SEAT_MISMATCH', NULL),
               if(bool_or(coalesce(b.flight <> h.flight, b.flight_id <> h.flight_id)),
                  'FLIGHT_MISMATCH', NULL),
               if(count(b.id) > count(bf.id) OR count(h.id) > count(hf.id), 'UNKNOWN_FLIGHT', NULL)
           ]) AS fault
    FROM standing b
    FULL JOIN holds h ON h.booking_id = b.id::VARCHAR
    LEFT JOIN flights bf ON bf.id = b.flight
    LEFT JOIN flights hf ON hf.id = h.flight
    GROUP BY 1
)
SELECT booking_id, fault, active_holds
FROM checked
WHERE fault IS NOT NULL
