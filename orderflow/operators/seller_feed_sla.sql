WITH days AS (
  SELECT seller_id, CAST(started_at AS DATE) AS day, min(started_at) AS deadline FROM job_runs GROUP BY 1, 2
),
objects AS (
  SELECT *, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id FROM feed_files
),
batches AS (
  SELECT * FROM objects
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]') AND size_bytes > 0 AND header IS NOT NULL
),
sellers AS (
  SELECT seller_id, unnest(['orders', 'returns']) AS feed
  FROM (SELECT seller_id FROM objects WHERE seller_id IS NOT NULL UNION SELECT seller_id FROM job_runs)
),
judged AS (
  SELECT s.seller_id, s.feed, d.day,
         EXISTS (SELECT 1 FROM batches b WHERE b.seller_id = s.seller_id AND b.feed = s.feed
                 AND b.modified <= d.deadline AND b.modified >= d.deadline - INTERVAL 24 HOUR) AS met
  FROM sellers s LEFT JOIN days d ON d.seller_id = s.seller_id
)
SELECT seller_id, feed, count(day) AS run_days, count(*) FILTER (day IS NOT NULL AND met) AS met_days,
       count(*) FILTER (day IS NOT NULL AND met) / nullif(count(day), 0)::DOUBLE AS met_share, max(day) FILTER (NOT met) AS last_missed
FROM judged GROUP BY 1, 2
