-- Start offset per listed partition of payment-transactions for lake-landing-transactions.
WITH latest AS (
  SELECT * FROM partition_listing WHERE topic = 'payment-transactions'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY listed_at DESC) = 1
),
m AS (
  SELECT topic, "partition", max(version) + 1 AS committed FROM offset_markers
  WHERE app_id = 'lake-landing-transactions' AND topic = 'payment-transactions' GROUP BY ALL
)
SELECT l.topic, l."partition", coalesce(m.committed, l.log_start_offset) AS start_offset,
       CASE WHEN m.committed IS NOT NULL THEN 'marker' ELSE 'earliest' END AS source
FROM latest l LEFT JOIN m USING (topic, "partition")
