-- Non-tombstone payment-transactions records absent from landed_rows.
SELECT DISTINCT t.topic, t."partition", t."offset", timezone('UTC', t."timestamp") AS "timestamp"
FROM topic_log t
WHERE t.topic = 'payment-transactions' AND t."value" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM landed_rows l WHERE l.kafka_topic = t.topic
                  AND l.kafka_partition = t."partition" AND l.kafka_offset = t."offset")
