-- Every delivered file's clean names, and how they differ from the episode columns.
-- uses: normalize_headers
SELECT
    file_name,
    names,
    list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS missing,
    list_sort([name FOR name IN names IF NOT list_contains(required || optional, name)]) AS extra
FROM (
    SELECT
        file_name,
        coalesce(list(clean_name ORDER BY field_no) FILTER (field_no IS NOT NULL), []) AS names,
        [
            'project_recnum', 'ppn', 'arrival_date', 'arrival_time', 'ed_source_of_referral',
            'mode_of_arrival', 'mode_of_separation', 'triage_category', 'facility_identifier',
            'area_identifier', 'facility_type', 'ed_diagnosis_code', 'ed_diagnosis_code_sct'
        ] AS required,
        [
            'age_recode', 'clinical_codeset', 'ed_visit_type', 'ed_diagnosis_code_updated',
            'text_dx',
            'departure_date', 'departure_time'
        ] AS optional
    FROM (SELECT DISTINCT file_name FROM extract_lines)
    LEFT JOIN normalize_headers USING (file_name)
    GROUP BY file_name
)
