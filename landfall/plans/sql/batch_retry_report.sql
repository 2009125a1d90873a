-- Micro-batches with several attempts or none committed.
SELECT query_id, batch_id, min(stream_name) AS stream_name, count(*) AS attempts, bool_or(committed) AS committed,
       timezone('UTC', min(started_at)) AS first_started, timezone('UTC', max(ended_at)) AS last_ended,
       coalesce(sum(num_input_rows) FILTER (WHERE NOT committed), 0)::BIGINT AS wasted_input_rows
FROM batch_runs GROUP BY query_id, batch_id
HAVING count(*) > 1 OR NOT bool_or(committed)
