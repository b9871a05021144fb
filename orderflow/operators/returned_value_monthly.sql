-- starts with _merged_feeds.sql
,
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
),
dated AS (
  SELECT seller_id, order_id, product_id, returned, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(quantity, '[0-9]{1,2}') THEN CAST(quantity AS BIGINT) ELSE 1 END AS units
  FROM flags
),
priced AS (
  SELECT d.*, l.price
  FROM dated d LEFT JOIN product_catalogue l
    ON d.seller_id = l.seller_id AND d.product_id = l.product_id AND CAST(l.listed_at AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.seller_id, d.order_id ORDER BY l.listed_at DESC NULLS LAST, l.listing_id DESC) = 1
)
SELECT seller_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS orders, count(*) FILTER (price IS NULL) AS unpriced_orders,
       coalesce(sum(units * price), 0) AS ordered_value, coalesce(sum(units * price) FILTER (returned), 0) AS returned_value,
       coalesce(sum(units * price) FILTER (returned), 0) / nullif(coalesce(sum(units * price), 0), 0) AS returned_share
FROM priced GROUP BY 1, 2
