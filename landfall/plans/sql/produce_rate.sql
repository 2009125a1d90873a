-- Offsets produced per hour between consecutive snapshots of a partition.
WITH s AS (SELECT DISTINCT ON (topic, "partition", listed_at) * FROM partition_listing),
p AS (
  SELECT topic, "partition", listed_at AS from_ts,
         lead(listed_at) OVER w AS to_ts, lead(log_end_offset) OVER w - log_end_offset AS offsets_added
  FROM s WINDOW w AS (PARTITION BY topic, "partition" ORDER BY listed_at)
)
SELECT topic, "partition", timezone('UTC', from_ts) AS from_ts, timezone('UTC', to_ts) AS to_ts, offsets_added,
       offsets_added / ((epoch_us(to_ts) - epoch_us(from_ts)) / 3600000000.0) AS per_hour
FROM p WHERE to_ts IS NOT NULL
