-- Each product's remaining stock.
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
), lines AS (
    SELECT ts, unnest(products, recursive := true), 1 AS sign
    FROM (SELECT DISTINCT * FROM market_events WHERE event_type = 'StockAdded')
    UNION ALL
    SELECT paid_at, unnest(products, recursive := true), -1
    FROM placed JOIN paid USING (order_id)
)
SELECT product_id, sum(sign * quantity)::BIGINT AS remaining
FROM lines
WHERE product_id IS NOT NULL AND quantity > 0
GROUP BY product_id
