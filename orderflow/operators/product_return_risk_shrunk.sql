-- starts with _merged_feeds.sql
,
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
),
rates AS (
  SELECT product_id, count(*) AS orders, CAST(sum(CASE WHEN returned THEN 1 ELSE 0 END) AS BIGINT) AS returned_orders,
         sum(CASE WHEN returned THEN 1 ELSE 0 END) / count(*)::DOUBLE AS return_rate
  FROM flags WHERE product_id IS NOT NULL GROUP BY product_id
),
overall AS (SELECT sum(returned_orders) / sum(orders)::DOUBLE AS m FROM rates)
SELECT product_id, orders, returned_orders, return_rate AS raw_rate,
       (returned_orders + 20 * (SELECT m FROM overall)) / (orders + 20)::DOUBLE AS shrunk_rate
FROM rates
