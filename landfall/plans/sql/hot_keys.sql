-- Ten keys with the most records per topic, ties by key bytes, with their share of the topic.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key" FROM topic_log),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
k AS (SELECT topic, "key", count(*) AS records FROM r WHERE "key" IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS key_rank FROM k)
SELECT ranked.topic, key_rank::INTEGER AS key_rank, "key", records, records / total AS share
FROM ranked JOIN t USING (topic) WHERE key_rank <= 10
