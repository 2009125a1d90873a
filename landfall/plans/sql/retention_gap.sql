-- Stored positions below the oldest offset the broker keeps.
WITH latest AS (
  SELECT * FROM partition_listing
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY listed_at DESC) = 1
),
m AS (SELECT app_id, topic, "partition", max(version) + 1 AS committed FROM offset_markers GROUP BY ALL)
SELECT m.app_id, m.topic, m."partition", m.committed, l.log_start_offset, l.log_start_offset - m.committed AS lost
FROM m JOIN latest l USING (topic, "partition")
WHERE m.committed < l.log_start_offset
