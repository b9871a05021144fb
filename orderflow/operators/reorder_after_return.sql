-- starts with _merged_feeds.sql
,
flags AS (
  SELECT c.*, (k.order_id IS NOT NULL) AS returned
  FROM cur c LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM dret WHERE order_id IS NOT NULL) k
    ON c.seller_id = k.seller_id AND c.order_id = k.order_id
),
dated AS (SELECT customer_id, returned, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day FROM flags WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(day) AS first_day FROM dated GROUP BY 1),
customers AS (
  SELECT customer_id, first_day, bool_or(returned AND day = first_day) AS first_returned,
         bool_or(day > first_day AND day <= first_day + 90) AS reordered
  FROM dated JOIN firsts USING (customer_id)
  WHERE day IS NOT NULL AND first_day + 90 <= (SELECT CAST(max(modified) AS DATE) FROM batches WHERE feed = 'orders')
  GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, first_returned, count(*) AS customers,
       count(*) FILTER (reordered) AS reordered, count(*) FILTER (reordered) / count(*)::DOUBLE AS reorder_rate
FROM customers GROUP BY 1, 2
