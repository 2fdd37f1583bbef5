-- The prepared episodes of all study patients, numbered latest first.
-- uses: prepare_episodes
SELECT
    ppn,
    row_number() OVER (PARTITION BY ppn ORDER BY arrival_dtg DESC NULLS LAST) AS item_no,
    project_recnum,
    arrival_dtg,
    mode_of_separation_chr,
    facility_identifier_chr
FROM prepare_episodes
SEMI JOIN study_cohort USING (ppn)
