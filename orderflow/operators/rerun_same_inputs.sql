WITH first_ok AS (
  SELECT * FROM (
    SELECT seller_id, orders_path, returns_path, started_at, run_id,
           row_number() OVER (PARTITION BY seller_id, orders_path, returns_path ORDER BY started_at, run_id) AS rn
    FROM job_runs WHERE state = 'SUCCEEDED') WHERE rn = 1
)
SELECT j.run_id, j.seller_id, j.state, j.started_at, f.run_id AS first_success_id
FROM job_runs j JOIN first_ok f
  ON f.seller_id = j.seller_id AND f.orders_path = j.orders_path AND f.returns_path = j.returns_path
WHERE f.started_at < j.started_at
