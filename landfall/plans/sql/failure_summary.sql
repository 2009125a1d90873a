-- Daily failures per stream, canonical class and kind ('unknown' outside the policy).
WITH f AS (
  SELECT *, lower(trim(error_class)) AS c, lower(trim(error_kind)) AS k FROM failure_events
),
p AS (
  SELECT *,
    CASE
      WHEN c = 'config' AND k IN ('invalid', 'missingfield', 'validationfailed', 'loadfailed') THEN 'Config'
      WHEN c = 'source' AND k IN ('connection', 'transient', 'unrecoverable') THEN 'Source'
      WHEN c = 'kafka' AND k IN ('messageparsing', 'consumercreation', 'subscription', 'consumption',
                                 'offsetcommit', 'healthcheck') THEN 'Kafka'
      WHEN c = 'delta' AND k IN ('schemaconversion', 'tablecreation', 'write', 'tableload', 'optimization',
                                 'vacuum') THEN 'Delta'
      WHEN c = 'serialization' AND k IN ('json', 'yaml', 'arrow', 'typeconversion') THEN 'Serialization'
      WHEN c = 'io' THEN 'Io'
      WHEN c = 'generic' THEN 'Generic'
    END AS cls
  FROM f
),
q AS (
  SELECT *,
    CASE WHEN cls IS NULL THEN 'unknown'
         WHEN cls IN ('Io', 'Generic') THEN coalesce(trim(error_kind), 'unknown')
         ELSE CASE k
           WHEN 'invalid' THEN 'Invalid' WHEN 'missingfield' THEN 'MissingField'
           WHEN 'validationfailed' THEN 'ValidationFailed' WHEN 'loadfailed' THEN 'LoadFailed'
           WHEN 'connection' THEN 'Connection' WHEN 'transient' THEN 'Transient'
           WHEN 'unrecoverable' THEN 'Unrecoverable' WHEN 'messageparsing' THEN 'MessageParsing'
           WHEN 'consumercreation' THEN 'ConsumerCreation' WHEN 'subscription' THEN 'Subscription'
           WHEN 'consumption' THEN 'Consumption' WHEN 'offsetcommit' THEN 'OffsetCommit'
           WHEN 'healthcheck' THEN 'HealthCheck' WHEN 'schemaconversion' THEN 'SchemaConversion'
           WHEN 'tablecreation' THEN 'TableCreation' WHEN 'write' THEN 'Write' WHEN 'tableload' THEN 'TableLoad'
           WHEN 'optimization' THEN 'Optimization' WHEN 'vacuum' THEN 'Vacuum' WHEN 'json' THEN 'Json'
           WHEN 'yaml' THEN 'Yaml' WHEN 'arrow' THEN 'Arrow' WHEN 'typeconversion' THEN 'TypeConversion'
         END
    END AS kind,
    cls IS NOT NULL AND cls NOT IN ('Config', 'Serialization') AS retryable,
    cls = 'Serialization' OR (cls = 'Kafka' AND k = 'messageparsing') OR (cls = 'Delta' AND k = 'schemaconversion')
      AS skipped
  FROM p
)
SELECT CAST(timezone('UTC', occurred_at) AS DATE) AS day, stream_name, coalesce(cls, 'unknown') AS error_class, kind AS error_kind,
       count(*) AS failures, count(*) FILTER (WHERE retryable) AS retryable_failures,
       count(*) FILTER (WHERE skipped) AS skipped,
       count(DISTINCT (topic, "partition", "offset")) FILTER (WHERE "offset" IS NOT NULL) AS records
FROM q GROUP BY ALL
