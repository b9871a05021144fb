-- starts with _merged_feeds.sql
,
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
)
SELECT seller_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS month, count(*) AS orders,
       CAST(sum(CASE WHEN returned THEN 1 ELSE 0 END) AS BIGINT) AS returned_orders,
       sum(CASE WHEN returned THEN 1 ELSE 0 END) / count(*)::DOUBLE AS return_rate
FROM flags GROUP BY 1, 2
