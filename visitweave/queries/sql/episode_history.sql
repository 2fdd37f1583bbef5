-- Every stored row and usable update, with the period in which it held.
WITH versions AS (
    SELECT
        *,
        row_number() OVER record AS version_no,
        max(received_at) OVER record AS valid_from
    FROM (SELECT DISTINCT * FROM episode_updates)
    WHERE project_recnum IS NOT NULL AND change_type IN ('upsert', 'delete')
    WINDOW record AS (PARTITION BY project_recnum ORDER BY update_seq)
),
all_rows AS (
    SELECT 'stored' AS origin, source_row AS origin_row, 0 AS version_no, false AS is_deleted, *
    FROM ed_episodes
    UNION ALL BY NAME
    SELECT 'update' AS origin, update_seq AS origin_row, false AS is_deleted, *
    FROM versions
    WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT
        'update' AS origin, update_seq AS origin_row, true AS is_deleted, project_recnum, version_no,
        valid_from
    FROM versions
    WHERE change_type = 'delete'
)
SELECT
    origin, origin_row, project_recnum, version_no, valid_from, valid_to, is_deleted, ppn,
    arrival_date, arrival_time, mode_of_separation, facility_identifier, ed_diagnosis_code_updated
FROM all_rows
LEFT JOIN (SELECT project_recnum, version_no - 1 AS version_no, valid_from AS valid_to FROM versions)
    USING (project_recnum, version_no)
