-- The valid episodes with their neighbours' values and their encounter's fields.
-- uses: build_encounters
SELECT valid_episodes.*, build_encounters.* EXCLUDE (source_row, project_recnum, ppn, arrival_dtg)
FROM valid_episodes
JOIN build_encounters USING (source_row)
