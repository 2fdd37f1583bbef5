-- Each facility code's records by kind of fault.
-- uses: valid_episodes
SELECT
    facility_identifier,
    facility_identifier_chr AS facility,
    count(*) AS records,
    count(*) FILTER (ppn IS NULL) AS no_patient,
    count(*) FILTER (arrival_dtg IS NULL) AS no_arrival,
    count(*) FILTER (mode_of_separation_chr IS NULL) AS no_separation,
    count(*) FILTER (triage_chr IS NULL) AS no_triage,
    count(*) FILTER (ed_diagnosis_code IS NULL AND ed_diagnosis_code_sct IS NULL) AS no_diagnosis,
    count(*) FILTER (source_row NOT IN (SELECT source_row FROM prepare_episodes)) AS duplicates,
    count(*) FILTER (source_row IN (SELECT source_row FROM valid_episodes)) / records AS valid_share
FROM cleaned_visits
JOIN decode_codes USING (source_row)
GROUP BY facility_identifier, facility
