-- Every reported visit with cleaned text and its arrival.
-- uses: parse_arrival
SELECT
    source_row,
    project_recnum,
    ppn,
    age_recode,
    arrival_dtg,
    nullif(nullif(trim(
        COLUMNS(* EXCLUDE (source_row, project_recnum, ppn, age_recode, arrival_dtg)),
        E' \t'), ''), 'NA')
FROM ed_episodes
JOIN parse_arrival USING (source_row)
