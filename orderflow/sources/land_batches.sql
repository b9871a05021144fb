WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
named AS (
  SELECT path AS source_path, feed, modified,
         'landing/' || feed || '/seller=' || seller_id || '/' || feed || '_' ||
           strftime(modified AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.csv' AS target
  FROM batches
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY modified, source_path) AS rn FROM named),
counts AS (
  SELECT file_path, count(*) AS n FROM order_rows GROUP BY file_path
  UNION ALL SELECT file_path, count(*) FROM return_rows GROUP BY file_path
)
SELECT source_path, CASE WHEN rn = 1 THEN target END AS landed_path,
       CAST(coalesce((SELECT sum(n) FROM counts c WHERE c.file_path = source_path), 0) AS BIGINT) AS lines
FROM ranked
