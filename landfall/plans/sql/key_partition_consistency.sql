-- Keys found in more than one partition of a topic.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM topic_log WHERE "key" IS NOT NULL)
SELECT topic, "key", count(DISTINCT "partition") AS partitions, count(*) AS records
FROM r GROUP BY topic, "key" HAVING count(DISTINCT "partition") > 1
