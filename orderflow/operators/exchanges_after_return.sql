-- starts with _reconciled_categories.sql
,
sold AS (
  SELECT seller_id, order_id, any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
         any_value(category) AS category, any_value(order_date) AS order_date, min(return_date) AS return_day
  FROM recat GROUP BY seller_id, order_id
),
judged AS (
  SELECT r.seller_id, r.order_id, r.category, count(f.order_id) AS n,
         coalesce(bool_or(f.product_id = r.product_id), false) AS product,
         coalesce(bool_or(f.category = r.category AND r.category <> 'unknown'), false) AS kind
  FROM sold r LEFT JOIN sold f
    ON f.customer_id = r.customer_id AND f.order_date BETWEEN r.return_day AND r.return_day + 30
   AND (f.seller_id IS DISTINCT FROM r.seller_id OR f.order_id <> r.order_id)
  WHERE r.return_day IS NOT NULL
  GROUP BY ALL
)
SELECT category, count(*) AS returned_orders, count(*) FILTER (product) AS same_product,
       count(*) FILTER (kind AND NOT product) AS same_category,
       count(*) FILTER (n > 0 AND NOT kind AND NOT product) AS other_order,
       count(*) FILTER (n = 0) AS no_order
FROM judged GROUP BY category
