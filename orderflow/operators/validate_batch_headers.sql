WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
)
SELECT path, feed, seller_id,
       len(CASE feed WHEN 'orders' THEN list_sort(list_filter(['Order ID', 'Customer ID', 'Order Date'], lambda x: NOT list_contains(coalesce(header, []::VARCHAR[]), x))) ELSE list_sort(list_filter(['Order ID', 'Return Reason', 'Return Date'], lambda x: NOT list_contains(coalesce(header, []::VARCHAR[]), x))) END) = 0 AS valid,
       CASE feed WHEN 'orders' THEN list_sort(list_filter(['Order ID', 'Customer ID', 'Order Date'], lambda x: NOT list_contains(coalesce(header, []::VARCHAR[]), x))) ELSE list_sort(list_filter(['Order ID', 'Return Reason', 'Return Date'], lambda x: NOT list_contains(coalesce(header, []::VARCHAR[]), x))) END AS missing_columns,
       CASE feed WHEN 'orders' THEN list_filter(header, lambda x: NOT list_contains(['Order ID', 'Customer ID', 'Order Date', 'Product ID', 'Quantity', 'Note'], x))
                 ELSE list_filter(header, lambda x: NOT list_contains(['Order ID', 'Return Reason', 'Return Date', 'Note'], x)) END AS extra_columns
FROM batches
