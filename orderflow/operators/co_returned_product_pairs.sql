-- starts with _merged_feeds.sql
,
rec AS (
  SELECT c.seller_id, c.order_id, c.customer_id, c.product_id, CASE WHEN regexp_full_match(c.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.order_date, '%Y-%m-%d') AS DATE) END AS order_date, c.quantity,
         (r.order_id IS NOT NULL) AS returned, r.return_reason, CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date,
         r.note AS return_note
  FROM cur c LEFT JOIN dret r ON c.seller_id = r.seller_id AND c.order_id = r.order_id
),
cp AS (SELECT DISTINCT customer_id, product_id FROM rec WHERE returned AND customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
FROM cp a JOIN cp b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
