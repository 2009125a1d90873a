-- Lag per listed partition of topics where lake-landing-transactions has markers.
WITH latest AS (
  SELECT * FROM partition_listing
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY listed_at DESC) = 1
),
m AS (
  SELECT topic, "partition", max(version) + 1 AS committed FROM offset_markers
  WHERE app_id = 'lake-landing-transactions' GROUP BY ALL
),
c AS (
  SELECT l.topic, l."partition", coalesce(m.committed, l.log_start_offset) AS committed,
         l.log_end_offset AS end_offset, l.log_start_offset
  FROM latest l LEFT JOIN m USING (topic, "partition")
  WHERE l.topic IN (SELECT topic FROM m)
)
SELECT topic, "partition", committed, end_offset,
       greatest(end_offset - greatest(committed, log_start_offset), 0)::BIGINT AS lag
FROM c
