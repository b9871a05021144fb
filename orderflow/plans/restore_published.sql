WITH runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY finished_at DESC, run_id DESC) AS rn
    FROM job_runs
    WHERE state = 'SUCCEEDED' AND finished_at <= TIMESTAMPTZ '2024-12-01 00:00:00+00'
      AND orders_path IN (SELECT file_path FROM order_rows)
  ) WHERE rn = 1
)
SELECT p.run_id, p.seller_id, o.order_id, o.customer_id, o.product_id,
       CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(o.order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       o.quantity, o.note AS order_note, 'orders' AS order_source, r.return_reason,
       CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date,
       r.note AS return_note, CASE WHEN r.order_id IS NOT NULL THEN 'returns' END AS return_source,
       p.started_at AS processing_timestamp
FROM runs p
JOIN order_rows o ON o.file_path = p.orders_path
LEFT JOIN return_rows r ON r.file_path = p.returns_path AND r.order_id = o.order_id
