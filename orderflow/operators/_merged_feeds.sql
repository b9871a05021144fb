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
cur AS (
  SELECT seller_id, order_id, customer_id, product_id, order_date, quantity, note, file_path AS source_path
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seller_id, order_id
      ORDER BY batch_modified DESC, file_path DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               order_date DESC NULLS LAST, quantity DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM olines WHERE order_id IS NOT NULL)
  WHERE rn = 1
),
dret AS (
  SELECT seller_id, order_id, return_reason, return_date, note, count(*) AS occurrences, min(fp) AS first_path
  FROM (
    SELECT *, first_value(file_path) OVER (
      PARTITION BY seller_id, order_id, return_reason, return_date, note
      ORDER BY batch_modified, file_path) AS fp
    FROM rlines)
  GROUP BY seller_id, order_id, return_reason, return_date, note
)
