-- starts with _merged_feeds.sql
,
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
),
listing AS (
  SELECT * FROM product_catalogue
  QUALIFY row_number() OVER (PARTITION BY seller_id, product_id ORDER BY listed_at DESC, listing_id DESC) = 1
),
placed AS (
  SELECT f.product_id, f.returned,
         coalesce(nullif(lower(regexp_replace(regexp_replace(l.category, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '[ \t\n\x0B\f\r\x{00A0}]+', ' ', 'g')), ''), 'unknown') AS category,
         CASE WHEN l.price IS NULL THEN 'unknown' WHEN l.price < 10 THEN 'under 10' WHEN l.price < 50 THEN '10 to 50'
              WHEN l.price < 200 THEN '50 to 200' ELSE '200 and over' END AS price_band
  FROM flags f LEFT JOIN listing l ON f.seller_id = l.seller_id AND f.product_id = l.product_id
),
top AS (
  SELECT category, price_band, max(n) AS n
  FROM (SELECT category, price_band, product_id, count(*) FILTER (returned) AS n FROM placed WHERE product_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT category, price_band, count(*) AS orders, count(*) FILTER (returned) AS returned_orders,
       count(*) FILTER (returned) / count(*)::DOUBLE AS return_rate, count(DISTINCT product_id) AS products,
       coalesce(any_value(top.n), 0) / nullif(count(*) FILTER (returned), 0)::DOUBLE AS top_product_share
FROM placed LEFT JOIN top USING (category, price_band)
GROUP BY category, price_band
