-- Next offset to read per topic partition: highest offset + 1, distinct offsets.
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records
FROM topic_log
GROUP BY topic, "partition"
