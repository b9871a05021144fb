WITH first AS (
  SELECT event_id, object_key, event_name, event_time, received_at, size_bytes, sequencer, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
             ORDER BY received_at, sequencer, object_key, event_name, event_time, size_bytes) AS rn,
           count(*) OVER (PARTITION BY event_id) AS deliveries
    FROM storage_events) WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_key
      ORDER BY length(ltrim(sequencer, '0')) DESC, upper(ltrim(sequencer, '0')) DESC, event_time DESC, event_id DESC) AS rn
  FROM first
),
state AS (
  SELECT l.object_key, starts_with(l.event_name, 'ObjectCreated') AS exists,
         CASE WHEN starts_with(l.event_name, 'ObjectCreated') THEN l.size_bytes END AS size_bytes,
         CASE WHEN starts_with(l.event_name, 'ObjectCreated') THEN l.event_time END AS last_modified,
         (SELECT count(DISTINCT f.event_id) FROM first f WHERE f.object_key = l.object_key
            AND starts_with(f.event_name, 'ObjectCreated')) AS writes,
         l.event_time AS last_event_time
  FROM ranked l WHERE rn = 1
)
SELECT * FROM state
