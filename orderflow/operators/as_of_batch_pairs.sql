WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
pairs AS (
  SELECT o.seller_id, o.path AS orders_path, o.modified AS orders_modified,
         r.path AS returns_path, r.modified AS returns_modified,
         row_number() OVER (PARTITION BY o.path ORDER BY r.modified DESC NULLS LAST, r.path DESC NULLS LAST) AS rn
  FROM batches o
  LEFT JOIN batches r ON r.feed = 'returns' AND r.seller_id = o.seller_id AND r.modified <= o.modified
  WHERE o.feed = 'orders'
)
SELECT seller_id, orders_path, orders_modified, returns_path, returns_modified FROM pairs WHERE rn = 1
