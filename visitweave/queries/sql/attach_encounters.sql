-- Encounter fields joined onto episodes by patient and record number.
-- uses: build_encounters
SELECT
    episode.source_row,
    fields.source_row AS matched_row,
    episode.ppn,
    episode.project_recnum,
    episode.arrival_dtg,
    count(fields.source_row) OVER (PARTITION BY episode.source_row) AS match_count,
    enctr_start_date, enctr_disch_date, enctr, enctr_episode, max_episodes, enctr_id
FROM prepare_episodes AS episode
LEFT JOIN build_encounters AS fields
    ON fields.ppn = episode.ppn
        AND fields.project_recnum IS NOT DISTINCT FROM episode.project_recnum
