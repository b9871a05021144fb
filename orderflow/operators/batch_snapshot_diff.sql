WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
olines AS (
  SELECT o.*, b.seller_id, b.modified AS batch_modified
  FROM order_rows o JOIN batches b ON o.file_path = b.path AND b.feed = 'orders'
),
rlines AS (
  SELECT r.*, b.seller_id, b.modified AS batch_modified
  FROM return_rows r JOIN batches b ON r.file_path = b.path AND b.feed = 'returns'
),
per_batch AS (
  SELECT * FROM (
    SELECT seller_id, order_id, file_path, customer_id, product_id, order_date, quantity, note,
           row_number() OVER (PARTITION BY seller_id, order_id, file_path
             ORDER BY customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
                      quantity DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM olines WHERE order_id IS NOT NULL) WHERE rn = 1
),
chain AS (
  SELECT seller_id, path, lag(path) OVER (PARTITION BY seller_id ORDER BY modified, path) AS previous_path
  FROM batches WHERE feed = 'orders'
),
now_side AS (
  SELECT c.path, n.order_id,
         EXISTS (SELECT 1 FROM per_batch p WHERE p.file_path = c.previous_path AND p.order_id = n.order_id) AS carried,
         EXISTS (SELECT 1 FROM per_batch p WHERE p.file_path = c.previous_path AND p.order_id = n.order_id
                 AND (n.customer_id IS DISTINCT FROM p.customer_id OR n.product_id IS DISTINCT FROM p.product_id
                      OR n.order_date IS DISTINCT FROM p.order_date OR n.quantity IS DISTINCT FROM p.quantity
                      OR n.note IS DISTINCT FROM p.note)) AS changed
  FROM chain c JOIN per_batch n ON n.file_path = c.path
),
dropped AS (
  SELECT c.path, count(*) AS dropped
  FROM chain c JOIN per_batch p ON p.file_path = c.previous_path
  WHERE NOT EXISTS (SELECT 1 FROM per_batch n WHERE n.file_path = c.path AND n.order_id = p.order_id)
  GROUP BY c.path
),
counts AS (
  SELECT path, count(*) FILTER (WHERE NOT carried) AS added, count(*) FILTER (WHERE carried) AS carried,
         count(*) FILTER (WHERE changed) AS changed
  FROM now_side GROUP BY path
)
SELECT c.seller_id, c.path, c.previous_path,
       CAST(coalesce(k.added, 0) AS BIGINT) AS added, CAST(coalesce(k.carried, 0) AS BIGINT) AS carried,
       CAST(coalesce(k.changed, 0) AS BIGINT) AS changed, CAST(coalesce(d.dropped, 0) AS BIGINT) AS dropped
FROM chain c LEFT JOIN counts k ON k.path = c.path LEFT JOIN dropped d ON d.path = c.path
