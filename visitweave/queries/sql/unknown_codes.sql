-- The codes in use that decode to no label.
-- uses: cleaned_visits, lookup_entries
SELECT
    column_name,
    code,
    entries IS NOT NULL AS listed,
    count(*) AS episodes,
    count(DISTINCT ppn) AS patients,
    min(source_row) AS first_row
FROM (
    SELECT source_row, ppn, uses.*
    FROM cleaned_visits, LATERAL (VALUES
        ('ed_source_of_referral', 'Referral Source - ED', ed_source_of_referral),
        ('mode_of_arrival', 'Mode of Arrival', mode_of_arrival),
        ('mode_of_separation', 'Mode of Separation (ED)', mode_of_separation),
        ('triage_category', 'Triage Category', triage_category),
        ('facility_identifier', 'Facility', facility_identifier),
        ('area_identifier', 'Area Identifier', area_identifier),
        ('facility_type', 'Facility Type', facility_type)
    ) AS uses (column_name, lookup_name, code)
)
LEFT JOIN lookup_entries USING (lookup_name, code)
WHERE code IS NOT NULL AND code_label IS NULL
GROUP BY ALL
