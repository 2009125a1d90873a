-- payment-transactions records each partition of lake-landing-transactions reads on restart.
WITH latest AS (
  SELECT * FROM partition_listing WHERE topic = 'payment-transactions'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY listed_at DESC) = 1
),
m AS (
  SELECT topic, "partition", max(version) + 1 AS committed FROM offset_markers
  WHERE app_id = 'lake-landing-transactions' AND topic = 'payment-transactions' GROUP BY ALL
),
s AS (SELECT l.topic, l."partition", coalesce(m.committed, l.log_start_offset) AS start_offset
      FROM latest l LEFT JOIN m USING (topic, "partition"))
SELECT DISTINCT ON (t.topic, t."partition", t."offset")
       t."key", t."value", t.topic, t."partition", t."offset", timezone('UTC', t."timestamp") AS "timestamp",
       t."timestampType", t.headers
FROM topic_log t JOIN s ON t.topic = s.topic AND t."partition" = s."partition"
WHERE t."offset" >= s.start_offset
