-- The encounters of the merged table, which are those that a refresh arrives at.
-- uses: refresh_encounters
SELECT * EXCLUDE (regrouped) FROM refresh_encounters
