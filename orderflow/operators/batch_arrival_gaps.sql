WITH batches AS (
  SELECT path, feed, CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END AS seller_id, modified, size_bytes, header
  FROM feed_files
  WHERE suffix(path, '.csv') AND NOT regexp_matches(path, '(^|/)[_.]')
    AND size_bytes > 0 AND header IS NOT NULL
),
seq AS (
  SELECT seller_id, feed, path, modified,
         nullif(regexp_extract(path, '([0-9]{8}_[0-9]{6})\.csv$', 1), '') AS name_time,
         lag(path) OVER w AS previous_path, lag(modified) OVER w AS previous_modified,
         lag(nullif(regexp_extract(path, '([0-9]{8}_[0-9]{6})\.csv$', 1), '')) OVER w AS previous_name
  FROM batches
  WINDOW w AS (PARTITION BY seller_id, feed ORDER BY modified, path)
)
SELECT seller_id, feed, path, previous_path,
       CAST(floor((epoch_us(modified) - epoch_us(previous_modified)) / 1000000.0) AS BIGINT) AS gap_seconds,
       coalesce(name_time < previous_name, false) AS out_of_order
FROM seq
