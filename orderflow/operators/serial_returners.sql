-- starts with _merged_feeds.sql
,
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
),
c AS (
  SELECT customer_id, count(*) AS orders, CAST(sum(CASE WHEN returned THEN 1 ELSE 0 END) AS BIGINT) AS returned_orders,
         count(DISTINCT seller_id) AS sellers
  FROM flags WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, orders, returned_orders, returned_orders / orders::DOUBLE AS return_rate, sellers
FROM c WHERE returned_orders >= 5 AND returned_orders / orders::DOUBLE >= 0.5
