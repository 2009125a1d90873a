-- Lag at every listing snapshot, counting markers stored at or before it.
WITH m AS (
  SELECT DISTINCT topic, "partition", version, last_updated FROM offset_markers
  WHERE app_id = 'lake-landing-transactions' AND last_updated IS NOT NULL
),
s AS (
  SELECT * FROM partition_listing
  WHERE topic IN (SELECT topic FROM offset_markers WHERE app_id = 'lake-landing-transactions')
),
c AS (
  SELECT s.topic, s."partition", s.listed_at, s.log_start_offset, s.log_end_offset,
         coalesce((SELECT max(version) + 1 FROM m WHERE m.topic = s.topic AND m."partition" = s."partition"
                   AND m.last_updated <= s.listed_at), s.log_start_offset) AS committed
  FROM s
)
SELECT topic, "partition", timezone('UTC', listed_at) AS listed_at, committed,
       greatest(log_end_offset - greatest(committed, log_start_offset), 0)::BIGINT AS lag
FROM c
