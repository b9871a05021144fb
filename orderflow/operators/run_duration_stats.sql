WITH d AS (
  SELECT state, (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS duration
  FROM job_runs WHERE finished_at IS NOT NULL
)
SELECT state, count(*) AS runs, CAST(quantile_disc(duration, 0.5) AS DOUBLE) AS p50_seconds,
       CAST(quantile_disc(duration, 0.95) AS DOUBLE) AS p95_seconds, max(duration) AS max_seconds
FROM d GROUP BY state
