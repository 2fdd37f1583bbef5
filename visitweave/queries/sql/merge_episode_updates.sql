-- The stored episodes after all usable updates.
-- uses: deciding_updates
SELECT
    origin, origin_row, project_recnum, ppn, arrival_date, arrival_time, mode_of_separation,
    facility_identifier, ed_diagnosis_code_updated
FROM (
    SELECT 'stored' AS origin, source_row AS origin_row, *
    FROM ed_episodes
    ANTI JOIN deciding_updates USING (project_recnum)
    UNION ALL BY NAME
    SELECT 'update' AS origin, update_seq AS origin_row, *
    FROM deciding_updates
    WHERE change_type = 'upsert'
)
