-- Every distinct non-tombstone record in the broker-neutral shape.
SELECT DISTINCT ON (topic, "partition", "offset")
       topic AS stream_topic, CAST("partition" AS VARCHAR) AS stream_partition, CAST("offset" AS VARCHAR) AS stream_offset,
       timezone('UTC', "timestamp") AS message_timestamp, "value" AS message_payload
FROM topic_log WHERE "value" IS NOT NULL
