-- The newest usable update of each record.
SELECT DISTINCT *
FROM episode_updates
WHERE project_recnum IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY update_seq = max(update_seq) OVER (PARTITION BY project_recnum)
