-- Every ordered pair of overlapping visits of the study patients.
-- uses: valid_episodes
SELECT
    one.source_row,
    other.source_row AS other_row,
    ppn,
    43200 - abs(date_diff('second', one.arrival_dtg, other.arrival_dtg)) AS overlap_seconds
FROM (FROM valid_episodes SEMI JOIN study_cohort USING (ppn)) AS one
JOIN valid_episodes AS other USING (ppn)
WHERE overlap_seconds >= 0
