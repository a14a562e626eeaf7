-- Each order with its payments and status.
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
SELECT order_id, buyer_id, amount, ts AS created_at, coalesce(payments, 0) AS payments, paid_at,
       CASE WHEN paid_at IS NULL THEN 'UNPAID' WHEN paid_at <= ts + INTERVAL 1 HOUR THEN 'PAID'
            ELSE 'PAID_LATE' END AS status
FROM placed LEFT JOIN paid USING (order_id)
