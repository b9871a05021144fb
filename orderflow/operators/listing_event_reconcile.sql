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
),
both_sides AS (
  SELECT coalesce(f.path, s.object_key) AS object_key, f.path IS NOT NULL AS listed, s.object_key IS NOT NULL AS has_events,
         coalesce(s.exists, false) AS exists, f.size_bytes AS listed_size, s.size_bytes AS event_size,
         f.modified, s.last_modified
  FROM feed_files f FULL OUTER JOIN state s ON f.path = s.object_key
),
issues AS (
  SELECT object_key, unnest(list_filter([
      CASE WHEN listed AND NOT has_events THEN 'no_event' END,
      CASE WHEN exists AND NOT listed THEN 'not_listed' END,
      CASE WHEN listed AND has_events AND NOT exists THEN 'deleted_but_listed' END,
      CASE WHEN listed AND exists AND listed_size IS DISTINCT FROM event_size THEN 'size_mismatch' END,
      CASE WHEN listed AND exists AND modified IS DISTINCT FROM last_modified THEN 'time_mismatch' END],
    lambda x: x IS NOT NULL)) AS issue, listed_size, event_size
  FROM both_sides
)
SELECT object_key, issue, listed_size, event_size FROM issues
