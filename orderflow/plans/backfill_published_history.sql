WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
pairs AS (
  SELECT * FROM (
    SELECT o.path AS orders_path, o.modified AS orders_modified, r.path AS returns_path,
           row_number() OVER (PARTITION BY o.path ORDER BY r.modified DESC, r.path DESC) AS rn
    FROM batches o JOIN batches r ON r.feed = 'returns' AND r.seller_id = o.seller_id AND r.modified <= o.modified
    WHERE o.feed = 'orders') WHERE rn = 1
)
SELECT o.orders_path, o.returns_path, o.order_id, o.customer_id, o.product_id, CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(o.order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       o.quantity, o.note AS order_note, 'orders' AS order_source, r.return_reason,
       CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date, r.note AS return_note,
       CASE WHEN r.order_id IS NOT NULL THEN 'returns' END AS return_source, o.orders_modified AS processing_timestamp
FROM (SELECT p.*, x.* FROM order_rows x JOIN pairs p ON x.file_path = p.orders_path) o
LEFT JOIN return_rows r ON r.file_path = o.returns_path AND r.order_id = o.order_id
