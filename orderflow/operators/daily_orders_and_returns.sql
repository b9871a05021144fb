-- starts with _merged_feeds.sql
,
o AS (SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day, count(*) AS orders FROM cur GROUP BY 1),
r AS (SELECT CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) END AS day, count(*) AS returns FROM dret GROUP BY 1)
SELECT coalesce(o.day, r.day) AS day, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(r.returns, 0) AS BIGINT) AS returns
FROM (SELECT * FROM o WHERE day IS NOT NULL) o FULL OUTER JOIN (SELECT * FROM r WHERE day IS NOT NULL) r ON o.day = r.day
