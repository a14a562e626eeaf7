-- The messages to each order's buyer.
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
SELECT order_id, 'order_created' AS template, buyer_id, ts AS due_at,
       'We have received your order ' || order_id || '.' AS message
FROM placed
WHERE buyer_id IS NOT NULL
UNION ALL
SELECT order_id, 'order_paid', buyer_id, greatest(ts, paid_at),
       'Your order ' || order_id || ' is paid. Thank you!'
FROM placed JOIN paid USING (order_id)
WHERE buyer_id IS NOT NULL
