-- Every line after a header with its status and, if accepted, its fields.
-- uses: file_layouts
WITH lines AS (
    SELECT
        line_id,
        file_name,
        missing,
        CASE WHEN len(fields) = len(names) THEN
            map(names, [nullif(nullif(trim(field, E' \t'), ''), 'NA') FOR field IN fields])
        END AS record
    FROM split_lines
    JOIN file_layouts USING (file_name)
    WHERE NOT is_header AND trim(line_text, E' \t') <> ''
), checked AS (
    SELECT
        line_id,
        file_name,
        CASE
            WHEN len(missing) > 0 THEN 'bad_header'
            WHEN record IS NULL THEN 'malformed'
            WHEN NOT regexp_full_match(record['ppn'], '[0-9]{1,18}')
                OR NOT regexp_full_match(record['project_recnum'], '[0-9]{1,18}') THEN 'bad_number'
            ELSE 'accepted'
        END AS status,
        if(status = 'accepted', record, NULL) AS accepted
    FROM lines
)
SELECT
    line_id,
    file_name,
    status,
    accepted['project_recnum']::BIGINT AS project_recnum,
    accepted['ppn']::BIGINT AS ppn,
    accepted['arrival_date'] AS arrival_date,
    accepted['arrival_time'] AS arrival_time,
    accepted['ed_source_of_referral'] AS ed_source_of_referral,
    accepted['mode_of_arrival'] AS mode_of_arrival,
    accepted['mode_of_separation'] AS mode_of_separation,
    accepted['triage_category'] AS triage_category,
    accepted['facility_identifier'] AS facility_identifier,
    accepted['area_identifier'] AS area_identifier,
    accepted['facility_type'] AS facility_type,
    accepted['ed_diagnosis_code'] AS ed_diagnosis_code,
    accepted['ed_diagnosis_code_sct'] AS ed_diagnosis_code_sct,
    accepted['text_dx'] AS text_dx
FROM checked
