-- Every distinct exported shard record in the broker-neutral shape.
SELECT DISTINCT ON (stream_name, shard_id, sequence_number)
       stream_name AS stream_topic, shard_id AS stream_partition, sequence_number AS stream_offset,
       timezone('UTC', arrival_timestamp) AS message_timestamp, data AS message_payload
FROM shard_records
