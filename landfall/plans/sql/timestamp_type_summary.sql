-- Records and time range per topic and timestamp type name.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log)
SELECT topic,
       CASE "timestampType" WHEN 0 THEN 'CreateTime' WHEN 1 THEN 'LogAppendTime' WHEN -1 THEN 'NoTimestampType' END
         AS timestamp_type,
       count(*) AS records,
       timezone('UTC', min("timestamp") FILTER (WHERE "timestampType" <> -1)) AS first_ts,
       timezone('UTC', max("timestamp") FILTER (WHERE "timestampType" <> -1)) AS last_ts
FROM r GROUP BY ALL
