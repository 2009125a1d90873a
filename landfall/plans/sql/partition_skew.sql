-- Records, payload bytes, share of the topic and share of the partition's most frequent key.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "value" FROM topic_log),
p AS (
  SELECT topic, "partition", count(*) AS records, sum(coalesce(octet_length("value"), 0))::BIGINT AS payload_bytes
  FROM r GROUP BY ALL
),
k AS (
  SELECT topic, "partition", max(n) AS top FROM (
    SELECT topic, "partition", "key", count(*) AS n FROM r WHERE "key" IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
)
SELECT p.topic, p."partition", records, payload_bytes,
       records / sum(records) OVER (PARTITION BY p.topic) AS topic_share,
       coalesce(top, 0) / records AS top_key_share
FROM p LEFT JOIN k USING (topic, "partition")
