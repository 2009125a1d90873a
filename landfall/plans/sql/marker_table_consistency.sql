-- Latest marker against the highest landed offset per partition of payment-transactions.
WITH m AS (
  SELECT topic, "partition", max(version) AS marker_version FROM offset_markers
  WHERE app_id = 'lake-landing-transactions' AND topic = 'payment-transactions' GROUP BY ALL
),
t AS (
  SELECT kafka_topic AS topic, kafka_partition AS "partition", max(kafka_offset) AS landed_max FROM landed_rows
  WHERE kafka_topic = 'payment-transactions' GROUP BY ALL
)
SELECT coalesce(m.topic, t.topic) AS topic, coalesce(m."partition", t."partition") AS "partition",
       marker_version, landed_max,
       CASE WHEN marker_version = landed_max THEN 'equal'
            WHEN marker_version IS NULL OR landed_max > marker_version THEN 'table_ahead'
            ELSE 'marker_ahead' END AS state
FROM m FULL JOIN t ON m.topic = t.topic AND m."partition" = t."partition"
