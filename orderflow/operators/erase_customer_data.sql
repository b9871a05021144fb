WITH lines AS (
  SELECT 'orders' AS feed, file_path, order_id, customer_id FROM order_rows
  UNION ALL SELECT 'returns', file_path, order_id, NULL FROM return_rows
),
keyed AS (
  SELECT feed, file_path, regexp_extract(file_path, 'seller=([^/]*)', 1) AS seller_id,
         nullif(upper(regexp_replace(order_id, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g')), '') AS id,
         coalesce(upper(regexp_replace(customer_id, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g')) = 'C000000042', false) AS named
  FROM lines
),
erased AS (SELECT DISTINCT seller_id, id FROM keyed WHERE named AND id IS NOT NULL),
judged AS (
  SELECT k.feed, k.file_path, k.named OR e.id IS NOT NULL AS gone
  FROM keyed k LEFT JOIN erased e ON k.seller_id = e.seller_id AND k.id = e.id
)
SELECT feed, file_path, count(*) FILTER (gone) AS removed_lines, count(*) FILTER (NOT gone) AS kept_lines
FROM judged GROUP BY 1, 2 HAVING count(*) FILTER (gone) > 0
