-- starts with _merged_feeds.sql
,
rec AS (
  SELECT c.seller_id, c.order_id, c.customer_id, c.product_id, CASE WHEN regexp_full_match(c.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.order_date, '%Y-%m-%d') AS DATE) END AS order_date, c.quantity,
         (r.order_id IS NOT NULL) AS returned, r.return_reason, CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date,
         r.note AS return_note
  FROM cur c LEFT JOIN dret r ON c.seller_id = r.seller_id AND c.order_id = r.order_id
),
matched AS (SELECT *, CASE WHEN return_reason IS NULL OR lower(regexp_replace(regexp_replace(return_reason, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '[ \t\n\x0B\f\r\x{00A0}]+', ' ', 'g')) = '' THEN 'unknown' ELSE lower(regexp_replace(regexp_replace(return_reason, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '[ \t\n\x0B\f\r\x{00A0}]+', ' ', 'g')) END AS label FROM rec WHERE returned)
SELECT label, count(*) AS returns, count(DISTINCT (seller_id, order_id)) AS orders,
       count(*) / (SELECT count(*) FROM matched)::DOUBLE AS share
FROM matched GROUP BY label
