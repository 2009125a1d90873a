-- Records stored more than once in landed_rows, and whether their copies are identical.
SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS copies,
       count(DISTINCT (payload, kafka_timestamp, kafka_timestamp_type, transaction_date, currency)) = 1 AS identical
FROM landed_rows GROUP BY ALL HAVING count(*) > 1
