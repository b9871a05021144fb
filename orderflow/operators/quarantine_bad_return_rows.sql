SELECT * FROM (
  SELECT file_path, order_id, return_reason, return_date,
         list_sort(list_filter([
           CASE WHEN (order_id IS NULL OR regexp_full_match(order_id, '[ \t\n\x0B\f\r\x{00A0}]*')) THEN 'missing_order_id' END,
           CASE WHEN (return_reason IS NULL OR regexp_full_match(return_reason, '[ \t\n\x0B\f\r\x{00A0}]*')) THEN 'missing_return_reason' END,
           CASE WHEN CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_return_date' END], lambda x: x IS NOT NULL)) AS problems
  FROM return_rows)
WHERE len(problems) > 0
