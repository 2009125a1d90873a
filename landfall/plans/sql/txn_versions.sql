-- One marker per landed partition: app id, topic, partition, txn id and the last offset written.
SELECT 'lake-landing-transactions' AS app_id, kafka_topic AS topic, kafka_partition AS "partition",
       'lake-landing-transactions-' || kafka_partition AS txn_app_id, max(kafka_offset) AS version
FROM landed_rows GROUP BY kafka_topic, kafka_partition
