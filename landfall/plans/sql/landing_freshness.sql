-- Per partition of payment-transactions: newest log and landed record times, their gap, records behind.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log
  WHERE topic = 'payment-transactions' AND "value" IS NOT NULL
),
t AS (
  SELECT kafka_topic AS topic, kafka_partition AS "partition", max(kafka_offset) AS landed_max,
         max(kafka_timestamp) FILTER (WHERE kafka_timestamp_type <> 'NoTimestampType') AS landed_latest
  FROM landed_rows WHERE kafka_topic = 'payment-transactions' GROUP BY ALL
)
SELECT r.topic, r."partition",
       timezone('UTC', max(r."timestamp") FILTER (WHERE r."timestampType" <> -1)) AS log_latest,
       timezone('UTC', any_value(t.landed_latest)) AS landed_latest,
       epoch_ms(max(r."timestamp") FILTER (WHERE r."timestampType" <> -1)) - epoch_ms(any_value(t.landed_latest))
         AS behind_ms,
       count(*) FILTER (WHERE t.landed_max IS NULL OR r."offset" > t.landed_max) AS records_behind
FROM r LEFT JOIN t ON r.topic = t.topic AND r."partition" = t."partition"
GROUP BY r.topic, r."partition"
