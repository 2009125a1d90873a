-- Offset range per partition, missing offsets and the largest gap between consecutive offsets.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
g AS (
  SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap FROM o
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, coalesce(max(gap), 0)::BIGINT AS largest_gap
FROM g GROUP BY topic, "partition"
