-- Per topic and header key: records carrying it, NULL values, repeats and distinct values.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", headers FROM topic_log),
e AS (SELECT topic, "partition", "offset", unnest(headers, recursive := true) FROM r),
per_record AS (
  SELECT topic, "partition", "offset", "key", count(*) AS entries, count(*) FILTER (WHERE "value" IS NULL) AS nulls
  FROM e GROUP BY ALL
),
c AS (
  SELECT topic, "key" AS header_key, count(*) AS records, sum(nulls)::BIGINT AS null_values,
         count(*) FILTER (WHERE entries > 1) AS repeated
  FROM per_record GROUP BY ALL
),
d AS (SELECT topic, "key" AS header_key, count(DISTINCT "value") AS distinct_values FROM e GROUP BY ALL)
SELECT c.topic, c.header_key, records, null_values, repeated, coalesce(distinct_values, 0) AS distinct_values
FROM c LEFT JOIN d ON c.topic = d.topic AND c.header_key IS NOT DISTINCT FROM d.header_key
