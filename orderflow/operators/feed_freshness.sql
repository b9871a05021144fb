WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
as_of_ts AS (SELECT max(modified) AS ts FROM feed_files),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id, feed ORDER BY modified DESC, path DESC) AS rn
    FROM batches WHERE modified <= (SELECT ts FROM as_of_ts)) WHERE rn = 1
),
grid AS (
  SELECT s.seller_id, f.feed FROM (SELECT DISTINCT CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id FROM feed_files) s,
       (VALUES ('orders'), ('returns')) f(feed)
  WHERE s.seller_id IS NOT NULL
)
SELECT g.seller_id, g.feed, n.path, n.modified,
       CAST(floor((epoch_us((SELECT ts FROM as_of_ts)) - epoch_us(n.modified)) / 3600000000.0) AS BIGINT) AS age_hours
FROM grid g LEFT JOIN newest n ON n.seller_id = g.seller_id AND n.feed = g.feed
