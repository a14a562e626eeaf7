-- The orders that have no payment within an hour.
WITH placed AS (
    SELECT *
    FROM market_events
    WHERE event_type = 'OrderCreated' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, event_id) = 1
), paid AS (
    SELECT order_id, count(DISTINCT event_id) AS payments, min(ts) AS paid_at
    FROM market_events
    WHERE event_type = 'PaymentCompleted'
    GROUP BY order_id
)
SELECT order_id, buyer_id, amount, ts AS created_at, ts + INTERVAL 1 HOUR AS deadline
FROM placed LEFT JOIN paid USING (order_id)
WHERE paid_at IS NULL OR paid_at > deadline
