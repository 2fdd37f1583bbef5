-- The hours from each visit to the patient's visits before and after it.
-- uses: valid_episodes
SELECT source_row, ppn, arrival_dtg, hours_to_next, hours_since_previous FROM valid_episodes
