-- starts with _merged_feeds.sql
,
per_batch AS (
  SELECT * FROM (
    SELECT seller_id, order_id, file_path, batch_modified, customer_id, product_id, order_date, quantity, note,
           row_number() OVER (PARTITION BY seller_id, order_id, file_path
             ORDER BY customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
                      quantity DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM olines WHERE order_id IS NOT NULL) WHERE rn = 1
),
flagged AS (
  SELECT *,
    lag(customer_id) OVER w AS p_c, lag(product_id) OVER w AS p_p, lag(order_date) OVER w AS p_d,
    lag(quantity) OVER w AS p_q, lag(note) OVER w AS p_n, row_number() OVER w AS pos
  FROM per_batch
  WINDOW w AS (PARTITION BY seller_id, order_id ORDER BY batch_modified, file_path)
),
starts AS (
  SELECT * FROM flagged
  WHERE pos = 1 OR customer_id IS DISTINCT FROM p_c OR product_id IS DISTINCT FROM p_p
     OR order_date IS DISTINCT FROM p_d OR quantity IS DISTINCT FROM p_q OR note IS DISTINCT FROM p_n
)
SELECT seller_id, order_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       customer_id, product_id, order_date, quantity, note,
       batch_modified AS valid_from, lead(batch_modified) OVER w AS valid_to,
       lead(batch_modified) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY seller_id, order_id ORDER BY batch_modified, file_path)
