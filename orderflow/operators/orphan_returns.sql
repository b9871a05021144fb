-- starts with _merged_feeds.sql
SELECT seller_id, order_id, return_reason, return_date, note, occurrences,
       CASE WHEN order_id IS NULL THEN 'null_key' ELSE 'no_order' END AS cause
FROM dret d
WHERE order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM cur c WHERE c.seller_id = d.seller_id AND c.order_id = d.order_id)
