-- The seven labels of every reported visit.
-- uses: cleaned_visits, lookup_entries
SELECT
    source_row,
    (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Referral Source - ED'
        AND code IS NOT DISTINCT FROM ed_source_of_referral) AS referral_source_chr,
    (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Mode of Arrival'
        AND code IS NOT DISTINCT FROM mode_of_arrival) AS mode_of_arrival_chr,
    (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Mode of Separation (ED)'
        AND code IS NOT DISTINCT FROM mode_of_separation) AS mode_of_separation_chr,
    (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Triage Category'
        AND code IS NOT DISTINCT FROM triage_category) AS triage_chr,
    (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Facility'
        AND code IS NOT DISTINCT FROM facility_identifier) AS facility_identifier_chr,
    (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Area Identifier'
        AND code IS NOT DISTINCT FROM area_identifier) AS area_identifier_chr,
    (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Facility Type'
        AND code IS NOT DISTINCT FROM facility_type) AS facility_type_chr
FROM cleaned_visits
