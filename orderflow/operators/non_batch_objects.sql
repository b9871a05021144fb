SELECT * FROM (
  SELECT path, feed, size_bytes, modified,
         list_sort(list_filter([
           CASE WHEN NOT suffix(path, '.csv') THEN 'not_csv' END,
           CASE WHEN regexp_matches(path, '(^|/)_') THEN 'temporary' END,
           CASE WHEN regexp_matches(path, '(^|/)[.]') THEN 'hidden' END,
           CASE WHEN size_bytes = 0 THEN 'zero_bytes' END,
           CASE WHEN header IS NULL THEN 'no_header' END], lambda x: x IS NOT NULL)) AS reasons
  FROM feed_files)
WHERE len(reasons) > 0
