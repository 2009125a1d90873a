-- One row per configured stream and problem found in its settings.
WITH c AS (
  SELECT s.*, (SELECT count(*) FROM declared_fields d WHERE d.stream_name = s.stream_name) > 0 AS has_schema,
         (SELECT count(*) FROM partition_listing l WHERE l.topic = s.topic) > 0 AS listed
  FROM stream_configs s
),
p AS (
  SELECT stream_name, unnest([
    CASE WHEN source_type = 'kafka' AND coalesce(trim(bootstrap_servers), '') = '' THEN 'empty_servers' END,
    CASE WHEN coalesce(trim(topic), '') = '' THEN 'empty_topic' END,
    CASE WHEN coalesce(trim(table_name), '') = '' THEN 'empty_table_name' END,
    CASE WHEN NOT has_schema THEN 'no_schema' END,
    CASE WHEN source_type IS NULL OR source_type NOT IN ('kafka', 'kinesis') THEN 'unknown_source' END,
    CASE WHEN sink_type IS NULL OR sink_type <> 'delta' THEN 'unknown_sink' END,
    CASE WHEN compression_type IS NULL
              OR compression_type NOT IN ('gzip', 'snappy', 'lz4', 'zstd', 'uncompressed') THEN 'unknown_codec' END,
    CASE WHEN write_mode IS NULL
              OR write_mode NOT IN ('append', 'overwrite', 'error_if_exists', 'ignore') THEN 'unknown_write_mode' END,
    CASE WHEN auto_offset_reset IS NOT NULL AND auto_offset_reset NOT IN ('earliest', 'latest')
         THEN 'unknown_offset_reset' END,
    CASE WHEN source_type = 'kafka' AND coalesce(trim(topic), '') <> '' AND NOT listed THEN 'topic_not_found' END,
    CASE WHEN batch_size IS NOT NULL AND batch_size < 1 THEN 'bad_batch_size' END
  ]) AS problem
  FROM c
)
SELECT DISTINCT stream_name, problem FROM p WHERE problem IS NOT NULL
