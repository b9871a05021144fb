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
per_seller AS (
  SELECT s.seller_id, o.path AS orders_path, o.header AS oh, r.path AS returns_path, r.header AS rh
  FROM (SELECT seller_id FROM newest UNION SELECT regexp_extract(path, 'seller=([^/]*)', 1) FROM feed_files WHERE contains(path, 'seller=')) s
  LEFT JOIN newest o ON o.seller_id IS NOT DISTINCT FROM s.seller_id AND o.feed = 'orders'
  LEFT JOIN newest r ON r.seller_id IS NOT DISTINCT FROM s.seller_id AND r.feed = 'returns'
),
m AS (SELECT *, list_sort(list_filter(['Order ID', 'Customer ID', 'Order Date'], lambda x: NOT list_contains(coalesce(oh, []::VARCHAR[]), x))) AS orders_missing, list_sort(list_filter(['Order ID', 'Return Reason', 'Return Date'], lambda x: NOT list_contains(coalesce(rh, []::VARCHAR[]), x))) AS returns_missing FROM per_seller)
SELECT seller_id, orders_path, returns_path, orders_missing, returns_missing,
       CASE WHEN orders_path IS NULL AND returns_path IS NULL THEN 'no batches'
            WHEN orders_path IS NULL THEN 'missing feed: orders'
            WHEN returns_path IS NULL THEN 'missing feed: returns'
            WHEN len(orders_missing) > 0 THEN 'orders missing columns: ' || array_to_string(orders_missing, ', ')
            WHEN len(returns_missing) > 0 THEN 'returns missing columns: ' || array_to_string(returns_missing, ', ')
       END AS skip_reason
FROM m
