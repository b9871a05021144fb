WITH first AS (
  SELECT event_id, object_key, event_name, event_time, received_at, size_bytes, sequencer, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
             ORDER BY received_at, sequencer, object_key, event_name, event_time, size_bytes) AS rn,
           count(*) OVER (PARTITION BY event_id) AS deliveries
    FROM storage_events) WHERE rn = 1
)
SELECT * FROM first
