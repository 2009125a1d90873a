-- Markers whose version is below one stored strictly earlier for the same app and partition.
WITH m AS (SELECT DISTINCT * FROM offset_markers WHERE last_updated IS NOT NULL),
s AS (
  SELECT a.app_id, a.topic, a."partition", a.last_updated, a.version,
         (SELECT max(b.version) FROM m b WHERE b.app_id = a.app_id AND b.topic = a.topic
            AND b."partition" = a."partition" AND b.last_updated < a.last_updated) AS previous_max
  FROM m a
)
SELECT DISTINCT app_id, topic, "partition", timezone('UTC', last_updated) AS last_updated, version, previous_max
FROM s WHERE version < previous_max
