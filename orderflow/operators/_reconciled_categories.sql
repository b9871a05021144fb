-- starts with _merged_feeds.sql
,
rec AS (
  SELECT c.seller_id, c.order_id, c.customer_id, c.product_id, CASE WHEN regexp_full_match(c.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.order_date, '%Y-%m-%d') AS DATE) END AS order_date, c.quantity,
         (r.order_id IS NOT NULL) AS returned, r.return_reason, CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date,
         r.note AS return_note
  FROM cur c LEFT JOIN dret r ON c.seller_id = r.seller_id AND c.order_id = r.order_id
),
listing AS (
  SELECT * FROM product_catalogue
  QUALIFY row_number() OVER (PARTITION BY seller_id, product_id ORDER BY listed_at DESC, listing_id DESC) = 1
),
recat AS (
  SELECT r.*, coalesce(nullif(lower(regexp_replace(regexp_replace(l.category, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '[ \t\n\x0B\f\r\x{00A0}]+', ' ', 'g')), ''), 'unknown') AS category
  FROM rec r LEFT JOIN listing l ON r.seller_id = l.seller_id AND r.product_id = l.product_id
)
