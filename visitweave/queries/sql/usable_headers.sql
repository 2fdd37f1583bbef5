-- For each file, the first split of its header that has all required columns, and their places.
-- uses: line_splits
SELECT
    file_name,
    rank,
    repair,
    fields,
    len(fields) AS width,
    list_position(names, 'text_dx') AS note,
    [list_position(names, name) FOR name IN required || optional] AS places,
    list_max([
        list_position(names, name)
        FOR name IN required[:4] || ['mode_of_separation', 'facility_identifier']
    ]) AS last_needed
FROM (
    SELECT
        *,
        [
            lower(array_to_string(regexp_extract_all(
                regexp_replace(
                    regexp_replace(field, '([a-z])([A-Z])', '\1 \2', 'g'),
                    '([A-Z])([A-Z][a-z])', '\1 \2', 'g'),
                '[A-Za-z0-9]+'), '_'))
            FOR field IN fields
        ] AS names,
        [
            'project_recnum', 'ppn', 'arrival_date', 'arrival_time', 'ed_source_of_referral',
            'mode_of_arrival', 'mode_of_separation', 'triage_category', 'facility_identifier',
            'area_identifier', 'facility_type', 'ed_diagnosis_code', 'ed_diagnosis_code_sct'
        ] AS required,
        [
            'age_recode', 'clinical_codeset', 'ed_visit_type', 'ed_diagnosis_code_updated',
            'departure_date', 'departure_time'
        ] AS optional
    FROM line_splits
    WHERE is_header
)
WHERE list_has_all(names, required)
QUALIFY rank = min(rank) OVER (PARTITION BY file_name)
