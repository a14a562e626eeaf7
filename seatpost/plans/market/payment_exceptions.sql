-- The payments that have no order, are repeated or miss the amount.
WITH placed AS (
    SELECT *
    FROM market_events
    WHERE event_type = 'OrderCreated' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, event_id) = 1
), payments AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, event_id) AS nth
    FROM (SELECT DISTINCT * FROM market_events WHERE event_type = 'PaymentCompleted')
)
SELECT p.event_id, order_id,
       CASE WHEN o.event_id IS NULL THEN 'UNKNOWN_ORDER' WHEN nth > 1 THEN 'REPEATED'
            WHEN p.amount IS NULL OR o.amount IS NULL OR p.amount <> o.amount
            THEN 'WRONG_AMOUNT' END AS problem,
       p.amount AS paid_amount, o.amount AS order_amount
FROM payments p LEFT JOIN placed o USING (order_id)
WHERE problem IS NOT NULL
