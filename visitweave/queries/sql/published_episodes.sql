-- Every prepared episode with its encounter's fields, in the published column order.
-- uses: build_encounters
SELECT
    project_recnum, ppn, age_recode, clinical_codeset, ed_source_of_referral, ed_diagnosis_code,
    ed_diagnosis_code_sct, ed_visit_type, referral_source_chr, mode_of_arrival_chr,
    mode_of_separation_chr, triage_chr, facility_identifier_chr, area_identifier_chr,
    facility_type_chr, ed_diagnosis_code_updated, text_dx, arrival_dtg, episode_pd_end,
    enctr_start_date, enctr_disch_date, enctr, enctr_episode, max_episodes, enctr_id, source_row,
    arrival_date, arrival_time, mode_of_arrival, mode_of_separation, triage_category,
    facility_identifier, area_identifier, facility_type, departure_date, departure_time
FROM prepare_episodes
LEFT JOIN (SELECT * EXCLUDE (project_recnum, ppn, arrival_dtg) FROM build_encounters)
    USING (source_row)
