SELECT feed, header, count(*) AS files, count(DISTINCT CASE WHEN strpos(path, 'seller=') > 0 THEN regexp_extract(path, 'seller=([^/]*)', 1) END) AS sellers,
       min(modified) AS first_seen, max(modified) AS last_seen
FROM feed_files WHERE header IS NOT NULL
GROUP BY feed, header
