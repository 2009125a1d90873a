-- First offset per partition whose record time is at or after 2024-03-15 00:00 UTC.
WITH q AS (
  SELECT topic, "partition", "offset", "timestamp" FROM topic_log
  WHERE "timestamp" >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND "timestampType" <> -1
),
f AS (SELECT topic, "partition", min("offset") AS "offset" FROM q GROUP BY ALL)
SELECT p.topic, p."partition", f."offset", timezone('UTC', (SELECT min(q."timestamp") FROM q WHERE q.topic = f.topic
       AND q."partition" = f."partition" AND q."offset" = f."offset")) AS record_timestamp
FROM (SELECT DISTINCT topic, "partition" FROM topic_log) p LEFT JOIN f USING (topic, "partition")
