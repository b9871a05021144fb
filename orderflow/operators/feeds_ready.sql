WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id, feed ORDER BY modified DESC, path DESC) AS rn
    FROM batches) WHERE rn = 1
),
sellers AS (
  SELECT DISTINCT CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id FROM feed_files
)
SELECT s.seller_id,
       (o.path IS NOT NULL AND r.path IS NOT NULL) AS ready,
       list_sort(list_filter([CASE WHEN o.path IS NULL THEN 'orders' END,
                              CASE WHEN r.path IS NULL THEN 'returns' END], lambda x: x IS NOT NULL)) AS missing,
       o.path AS orders_path, r.path AS returns_path
FROM sellers s
LEFT JOIN newest o ON o.seller_id = s.seller_id AND o.feed = 'orders'
LEFT JOIN newest r ON r.seller_id = s.seller_id AND r.feed = 'returns'
WHERE s.seller_id IS NOT NULL
