-- Per partition: rows, copies, records delivered more than once, most copies of one record.
WITH r AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM topic_log GROUP BY ALL
)
SELECT topic, "partition", sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE n > 1) AS records_redelivered, max(n) AS max_copies
FROM r GROUP BY topic, "partition"
