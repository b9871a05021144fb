-- starts with _merged_feeds.sql
,
rec AS (
  SELECT c.seller_id, c.order_id, c.customer_id, c.product_id, CASE WHEN regexp_full_match(c.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.order_date, '%Y-%m-%d') AS DATE) END AS order_date, c.quantity,
         (r.order_id IS NOT NULL) AS returned, r.return_reason, CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date,
         r.note AS return_note
  FROM cur c LEFT JOIN dret r ON c.seller_id = r.seller_id AND c.order_id = r.order_id
)
SELECT seller_id, order_id, max(customer_id) AS customer_id, count(*) AS returns,
       list_sort(coalesce(list(DISTINCT return_reason) FILTER (WHERE return_reason IS NOT NULL), []::VARCHAR[])) AS reasons,
       min(return_date) AS first_return, max(return_date) AS last_return
FROM rec WHERE returned
GROUP BY seller_id, order_id
HAVING count(*) >= 2
