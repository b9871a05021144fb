-- starts with _merged_feeds.sql
,
rec AS (
  SELECT c.seller_id, c.order_id, c.customer_id, c.product_id, CASE WHEN regexp_full_match(c.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.order_date, '%Y-%m-%d') AS DATE) END AS order_date, c.quantity,
         (r.order_id IS NOT NULL) AS returned, r.return_reason, CASE WHEN regexp_full_match(r.return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.return_date, '%Y-%m-%d') AS DATE) END AS return_date,
         r.note AS return_note
  FROM cur c LEFT JOIN dret r ON c.seller_id = r.seller_id AND c.order_id = r.order_id
),
weekly AS (
  SELECT product_id, CAST(date_trunc('week', return_date) AS DATE) AS week, count(*) AS returns
  FROM rec WHERE returned AND product_id IS NOT NULL AND return_date IS NOT NULL GROUP BY 1, 2
),
compared AS (
  SELECT w.product_id, w.week, w.returns, coalesce(sum(b.returns), 0) / 8::DOUBLE AS baseline
  FROM weekly w LEFT JOIN weekly b ON b.product_id = w.product_id AND b.week < w.week AND b.week >= w.week - 56
  GROUP BY 1, 2, 3
)
SELECT *, returns >= 5 AND returns >= 3 * baseline AS spike
FROM compared WHERE week >= (SELECT min(week) FROM weekly) + 56
