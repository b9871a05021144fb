-- starts with _reconciled_categories.sql
,
placed AS (
  SELECT seller_id, order_id, any_value(order_date) AS day,
         min(return_date) FILTER (return_date < DATE '2024-10-01') AS back
  FROM rec WHERE order_date < DATE '2024-10-01' GROUP BY seller_id, order_id
),
seen AS (
  SELECT date_trunc('month', day)::DATE AS month, back IS NOT NULL AS returned,
         greatest(coalesce(back, DATE '2024-09-30') - day, 0) AS delay
  FROM placed
),
daily AS (SELECT delay, count(*) FILTER (returned) AS r FROM seen GROUP BY delay),
hazard AS (
  SELECT d.delay, d.r / (1.0 + (SELECT count(*) FROM seen s WHERE s.delay >= d.delay)) AS h FROM daily d WHERE d.r > 0
),
chance AS (
  SELECT d.delay, 1 - coalesce((SELECT product(1 - h) FROM hazard z WHERE z.delay > d.delay), 1) AS p FROM daily d
)
SELECT month, count(*) AS orders, count(*) FILTER (returned) AS returned_so_far,
       sum(CASE WHEN returned THEN 0 ELSE p END) AS still_to_come
FROM seen JOIN chance USING (delay) GROUP BY month
