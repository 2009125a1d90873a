-- Landing counters per stream from the highest committed attempt of each batch.
WITH b AS (
  SELECT * FROM batch_runs WHERE committed
  QUALIFY row_number() OVER (PARTITION BY query_id, batch_id ORDER BY attempt DESC) = 1
),
s AS (
  SELECT stream_name, sum(num_landed) AS ok, sum(num_dead_letters) AS bad, sum(payload_bytes) AS bytes,
         count(*) FILTER (WHERE num_input_rows > 0) AS batches, count(*) FILTER (WHERE files_written > 0) AS writes
  FROM b GROUP BY stream_name
)
SELECT n.stream_name,
       (coalesce(ok, 0) + coalesce(bad, 0))::BIGINT AS total_messages,
       coalesce(ok, 0)::BIGINT AS successful_messages, coalesce(bad, 0)::BIGINT AS failed_messages,
       coalesce(bytes, 0)::BIGINT AS bytes_processed, coalesce(batches, 0)::BIGINT AS batches_processed,
       CASE WHEN coalesce(batches, 0) > 0 THEN (coalesce(ok, 0) + coalesce(bad, 0)) / batches ELSE 0 END::DOUBLE
         AS avg_batch_size,
       coalesce(writes, 0)::BIGINT AS delta_writes, coalesce(batches, 0)::BIGINT AS kafka_commits
FROM (SELECT DISTINCT stream_name FROM batch_runs) n LEFT JOIN s USING (stream_name)
