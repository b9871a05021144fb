SELECT * FROM (
  SELECT file_path, order_id, customer_id, order_date,
         list_sort(list_filter([
           CASE WHEN (order_id IS NULL OR regexp_full_match(order_id, '[ \t\n\x0B\f\r\x{00A0}]*')) THEN 'missing_order_id' END,
           CASE WHEN (customer_id IS NULL OR regexp_full_match(customer_id, '[ \t\n\x0B\f\r\x{00A0}]*')) THEN 'missing_customer_id' END,
           CASE WHEN CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_order_date' END], lambda x: x IS NOT NULL)) AS problems
  FROM order_rows)
WHERE len(problems) > 0
