-- Whether each visit overlaps another of the same patient.
-- uses: overlap_ranges
SELECT
    source_row,
    ppn,
    arrival_dtg,
    arrival_dtg + INTERVAL 12 HOURS AS episode_pd_end,
    overlap_count > 1 AS has_overlap
FROM valid_episodes
JOIN overlap_ranges USING (source_row, ppn)
