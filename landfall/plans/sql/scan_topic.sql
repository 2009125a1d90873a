-- All records of customer-profiles, each (topic, partition, offset) once, as stored.
SELECT DISTINCT ON (topic, "partition", "offset")
       "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType", headers
FROM topic_log WHERE topic = 'customer-profiles'
