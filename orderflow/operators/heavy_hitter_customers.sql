WITH named AS (SELECT customer_id FROM order_rows WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS lines FROM named GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM named)
