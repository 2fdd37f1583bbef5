-- The first report of each patient and arrival, cleaned and decoded.
-- uses: cleaned_visits, decode_codes
SELECT
    source_row, project_recnum, ppn, arrival_date, arrival_time, ed_source_of_referral,
    mode_of_arrival, mode_of_separation, triage_category, facility_identifier, area_identifier,
    facility_type, ed_diagnosis_code, ed_diagnosis_code_sct, age_recode, clinical_codeset,
    ed_visit_type, ed_diagnosis_code_updated, text_dx, departure_date, departure_time, arrival_dtg,
    decode_codes.* EXCLUDE (source_row)
FROM cleaned_visits
JOIN decode_codes USING (source_row)
WHERE source_row IN (SELECT min(source_row) FROM cleaned_visits GROUP BY ppn, arrival_dtg)
