SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, state, count(*) AS runs,
       count(DISTINCT seller_id) AS sellers, count(finished_at) AS finished
FROM job_runs GROUP BY 1, 2
