-- Whether each expected topic exists, its partitions, and how many hold records.
WITH e AS (SELECT DISTINCT topic FROM stream_configs WHERE source_type = 'kafka' AND topic IS NOT NULL AND topic <> ''),
l AS (SELECT topic, count(DISTINCT "partition") AS partitions FROM partition_listing GROUP BY topic),
r AS (SELECT topic, count(DISTINCT "partition") AS partitions_with_records FROM topic_log GROUP BY topic)
SELECT e.topic, l.partitions IS NOT NULL AS topic_exists, coalesce(l.partitions, 0)::BIGINT AS partitions,
       coalesce(r.partitions_with_records, 0)::BIGINT AS partitions_with_records,
       l.partitions IS NOT NULL AND coalesce(l.partitions, 0) > 0 AS healthy
FROM e LEFT JOIN l USING (topic) LEFT JOIN r USING (topic)
