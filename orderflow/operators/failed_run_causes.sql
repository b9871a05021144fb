WITH f AS (
  SELECT *, CASE WHEN error_message IS NOT NULL THEN regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1), '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g') END AS cause
  FROM job_runs WHERE state IN ('FAILED', 'TIMEOUT')
)
SELECT cause, count(*) AS runs, count(DISTINCT seller_id) AS sellers, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM f GROUP BY cause
