-- starts with _merged_feeds.sql
,
rec AS (
  SELECT c.seller_id, c.order_id, c.customer_id, c.product_id, CASE WHEN regexp_full_match(c.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.order_date, '%Y-%m-%d') AS DATE) END AS order_date, c.quantity,
         (r.order_id IS NOT NULL) AS returned, r.return_reason, CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date,
         r.note AS return_note
  FROM cur c LEFT JOIN dret r ON c.seller_id = r.seller_id AND c.order_id = r.order_id
),
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
),
orph AS (
  SELECT seller_id, count(*) AS n FROM dret d
  WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM cur c WHERE c.seller_id = d.seller_id AND c.order_id = d.order_id)
  GROUP BY seller_id
),
o AS (SELECT seller_id, count(*) AS orders, sum(CASE WHEN returned THEN 1 ELSE 0 END) AS returned_orders FROM flags GROUP BY seller_id),
d AS (SELECT seller_id, count(*) AS n FROM dret GROUP BY seller_id),
m AS (
  SELECT seller_id, quantile_disc(CAST(return_date - order_date AS INTEGER), 0.5) AS median_days
  FROM rec WHERE returned AND order_date IS NOT NULL AND return_date IS NOT NULL GROUP BY seller_id
),
s AS (SELECT seller_id FROM o UNION SELECT seller_id FROM d)
SELECT s.seller_id, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.returned_orders, 0) AS BIGINT) AS returned_orders,
       CASE WHEN coalesce(o.orders, 0) > 0 THEN o.returned_orders / o.orders::DOUBLE END AS return_rate,
       CAST(coalesce(d.n, 0) AS BIGINT) AS distinct_returns, CAST(coalesce(orph.n, 0) AS BIGINT) AS orphan_returns,
       CAST(m.median_days AS INTEGER) AS median_days
FROM s LEFT JOIN o ON o.seller_id IS NOT DISTINCT FROM s.seller_id
LEFT JOIN d ON d.seller_id IS NOT DISTINCT FROM s.seller_id
LEFT JOIN orph ON orph.seller_id IS NOT DISTINCT FROM s.seller_id
LEFT JOIN m ON m.seller_id IS NOT DISTINCT FROM s.seller_id
