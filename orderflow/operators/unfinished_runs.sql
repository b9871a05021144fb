WITH as_of_ts AS (SELECT greatest(max(started_at), max(finished_at)) AS ts FROM job_runs)
SELECT run_id, seller_id, state, started_at,
       CAST(floor((epoch_us((SELECT ts FROM as_of_ts)) - epoch_us(started_at)) / 60000000.0) AS BIGINT) AS age_minutes
FROM job_runs WHERE finished_at IS NULL
