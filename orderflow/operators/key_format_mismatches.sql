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
ok AS (SELECT DISTINCT seller_id, order_id FROM olines WHERE order_id IS NOT NULL),
rk AS (SELECT seller_id, order_id, count(*) AS return_lines FROM rlines WHERE order_id IS NOT NULL GROUP BY seller_id, order_id),
unmatched AS (
  SELECT * FROM rk WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.seller_id = rk.seller_id AND ok.order_id = rk.order_id)
)
SELECT u.seller_id, u.order_id AS return_key, ok.order_id AS order_key, u.return_lines
FROM unmatched u JOIN ok ON ok.seller_id = u.seller_id AND upper(regexp_replace(ok.order_id, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g')) = upper(regexp_replace(u.order_id, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'))
