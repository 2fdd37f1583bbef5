-- One row per lookup and code, with the label of its first listing.
SELECT
    lookup_name,
    code,
    first(label ORDER BY file_row) AS code_label,
    min(file_row) AS first_row,
    count(*) AS entries,
    count(DISTINCT [label]) > 1 AS conflicting
FROM (
    SELECT
        file_row,
        nullif(nullif(trim(COLUMNS(['lookup_name', 'code', 'label']), E' \t'), ''), 'NA')
    FROM (
        SELECT dictionary_row, domain_item_name, domain_value_code, domain_value_descriptive_term
        FROM code_dictionary
        WHERE trim(domain_item_name, E' \t') IN (
            'Referral Source - ED', 'Mode of Arrival', 'Mode of Separation (ED)', 'Triage Category',
            'Area Identifier', 'Facility Type')
        UNION ALL
        SELECT facility_row, 'Facility', facility_code, facility_label FROM facility_list
    ) AS listed (file_row, lookup_name, code, label)
)
GROUP BY ALL
