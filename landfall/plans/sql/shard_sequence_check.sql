-- Per shard: rows, copies, sequence and arrival ranges, arrival-order problems.
WITH d AS (SELECT DISTINCT ON (stream_name, shard_id, sequence_number) * FROM shard_records),
o AS (
  SELECT *, max(arrival_timestamp) OVER (PARTITION BY stream_name, shard_id
        ORDER BY length(sequence_number), sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM d
),
c AS (SELECT stream_name, shard_id, count(*) AS records, count(*) FILTER (WHERE arrival_timestamp < prev) AS ooo
      FROM o GROUP BY ALL),
a AS (
  SELECT stream_name, shard_id, count(*) AS rows,
         arg_min(sequence_number, (length(sequence_number), sequence_number)) AS first_sequence,
         arg_max(sequence_number, (length(sequence_number), sequence_number)) AS last_sequence,
         min(arrival_timestamp) AS first_arrival, max(arrival_timestamp) AS last_arrival
  FROM shard_records GROUP BY ALL
)
SELECT a.stream_name, a.shard_id, rows, records, rows - records AS copies, first_sequence, last_sequence,
       timezone('UTC', first_arrival) AS first_arrival, timezone('UTC', last_arrival) AS last_arrival,
       ooo AS out_of_order
FROM a JOIN c USING (stream_name, shard_id)
