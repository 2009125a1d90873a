-- Snapshots with no leader or fewer in-sync replicas than replicas.
SELECT topic, "partition", timezone('UTC', listed_at) AS listed_at,
       CASE WHEN leader_id IS NULL THEN 'offline' ELSE 'under_replicated' END AS state,
       greatest(len(coalesce(replica_ids, [])) - isr_count, 0)::INTEGER AS missing_replicas
FROM partition_listing
WHERE leader_id IS NULL OR isr_count < len(coalesce(replica_ids, []))
