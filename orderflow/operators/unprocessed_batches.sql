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
done AS (
  SELECT 'orders' AS feed, orders_path AS path FROM job_runs WHERE state = 'SUCCEEDED'
  UNION SELECT 'returns', returns_path FROM job_runs WHERE state = 'SUCCEEDED'
),
last_ok AS (SELECT seller_id, max(started_at) AS last_success FROM job_runs WHERE state = 'SUCCEEDED' GROUP BY seller_id)
SELECT n.seller_id, n.feed, n.path, n.modified, l.last_success
FROM newest n LEFT JOIN last_ok l ON l.seller_id = n.seller_id
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.feed = n.feed AND d.path = n.path)
