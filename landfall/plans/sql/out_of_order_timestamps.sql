-- Records whose timestamp is behind the highest timestamp of lower offsets, per partition.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", epoch_ms("timestamp") AS ms
  FROM topic_log WHERE "timestampType" <> -1
),
s AS (
  SELECT *, max(ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r
)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE prev > ms) AS out_of_order,
       coalesce(max(prev - ms) FILTER (WHERE prev > ms), 0)::BIGINT AS max_behind_ms
FROM s GROUP BY ALL
