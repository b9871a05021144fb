-- starts with _merged_feeds.sql
,
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
),
rates AS (
  SELECT customer_id, count(*) AS orders, CAST(sum(CASE WHEN returned THEN 1 ELSE 0 END) AS BIGINT) AS returned_orders,
         sum(CASE WHEN returned THEN 1 ELSE 0 END) / count(*)::DOUBLE AS return_rate
  FROM flags WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY returned_orders DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, orders, returned_orders, return_rate
FROM rates ORDER BY returned_orders DESC, customer_id ASC LIMIT 100
