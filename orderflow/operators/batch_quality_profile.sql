WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
od AS (
  SELECT file_path, order_id, order_date AS d, count(*) AS n
  FROM order_rows GROUP BY file_path, order_id, customer_id, product_id, order_date, quantity, note
),
rd AS (
  SELECT file_path, order_id, return_date AS d, count(*) AS n
  FROM return_rows GROUP BY file_path, order_id, return_reason, return_date, note
),
stats AS (
  SELECT 'orders' AS feed, file_path, sum(n) AS lines, sum(n) - count(*) AS repeated_lines,
         sum(CASE WHEN (order_id IS NULL OR regexp_full_match(order_id, '[ \t\n\x0B\f\r\x{00A0}]*')) THEN n ELSE 0 END) AS missing_keys,
         sum(CASE WHEN CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END IS NULL THEN n ELSE 0 END) AS bad_dates,
         count(DISTINCT order_id) AS distinct_keys
  FROM od GROUP BY file_path
  UNION ALL
  SELECT 'returns', file_path, sum(n), sum(n) - count(*),
         sum(CASE WHEN (order_id IS NULL OR regexp_full_match(order_id, '[ \t\n\x0B\f\r\x{00A0}]*')) THEN n ELSE 0 END),
         sum(CASE WHEN CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END IS NULL THEN n ELSE 0 END),
         count(DISTINCT order_id)
  FROM rd GROUP BY file_path
)
SELECT b.path, b.feed, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(s.repeated_lines, 0) AS BIGINT) AS repeated_lines,
       CAST(coalesce(s.missing_keys, 0) AS BIGINT) AS missing_keys,
       CAST(coalesce(s.bad_dates, 0) AS BIGINT) AS bad_dates,
       CAST(coalesce(s.distinct_keys, 0) AS BIGINT) AS distinct_keys
FROM batches b LEFT JOIN stats s ON s.file_path = b.path AND s.feed = b.feed
