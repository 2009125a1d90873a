-- Markers of unknown apps, unlisted partitions or empty partitions.
WITH latest AS (
  SELECT * FROM partition_listing
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY listed_at DESC) = 1
),
m AS (SELECT app_id, topic, "partition", max(version) AS latest_version FROM offset_markers GROUP BY ALL),
r AS (
  SELECT m.*,
    CASE WHEN m.app_id NOT IN (SELECT consumer_group FROM stream_configs WHERE consumer_group IS NOT NULL)
           THEN 'unknown_app'
         WHEN l.topic IS NULL THEN 'unlisted_partition'
         WHEN l.log_end_offset = l.log_start_offset THEN 'empty_partition' END AS reason
  FROM m LEFT JOIN latest l USING (topic, "partition")
)
SELECT app_id, topic, "partition", reason, latest_version FROM r WHERE reason IS NOT NULL
