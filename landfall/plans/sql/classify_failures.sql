-- Retryable, skip and delay of every failure by the fixed error policy.
WITH f AS (SELECT failure_id, lower(trim(error_class)) AS c, lower(trim(error_kind)) AS k FROM failure_events),
p AS (
  SELECT failure_id,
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
    END AS error_class, k
  FROM f
)
SELECT failure_id, error_class,
  CASE WHEN error_class IS NULL THEN NULL WHEN error_class IN ('Config', 'Serialization') THEN false ELSE true END
    AS retryable,
  CASE WHEN error_class IS NULL THEN NULL
       WHEN error_class = 'Serialization' OR (error_class = 'Kafka' AND k = 'messageparsing')
            OR (error_class = 'Delta' AND k = 'schemaconversion') THEN true ELSE false END AS skip,
  CASE WHEN error_class IS NULL THEN NULL WHEN error_class = 'Kafka' THEN 1000 WHEN error_class = 'Delta' THEN 2000
       ELSE 5000 END::INTEGER AS retry_delay_ms
FROM p
