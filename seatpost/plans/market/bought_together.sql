-- Each product's five most frequent companions, by listing every pair.
WITH placed AS (
    SELECT *
    FROM market_events
    WHERE event_type = 'OrderCreated' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, event_id) = 1
), contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT order_id, unnest(products, recursive := true) FROM placed)
    WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY order_id, product_id
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
           AS list_position,
       b.product_id AS other_product_id, count(*) AS shared_orders,
       count(*) / a.baskets AS confidence
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.baskets, b.product_id
HAVING count(*) >= 2
QUALIFY list_position <= 5
