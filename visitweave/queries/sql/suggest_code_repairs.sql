-- The nearest listed code for each unlisted one, from comparing it with its whole list.
-- uses: cleaned_visits, lookup_entries
WITH uses AS (
    SELECT column_name, lookup_name, code, count(*) AS episodes
    FROM cleaned_visits, LATERAL (VALUES
        ('ed_source_of_referral', 'Referral Source - ED', ed_source_of_referral),
        ('mode_of_arrival', 'Mode of Arrival', mode_of_arrival),
        ('mode_of_separation', 'Mode of Separation (ED)', mode_of_separation),
        ('triage_category', 'Triage Category', triage_category),
        ('facility_identifier', 'Facility', facility_identifier),
        ('area_identifier', 'Area Identifier', area_identifier),
        ('facility_type', 'Facility Type', facility_type)
    ) AS coded (column_name, lookup_name, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
), unknown AS (
    FROM uses ANTI JOIN lookup_entries USING (lookup_name, code)
), compared AS (
    SELECT
        unknown.column_name,
        unknown.code,
        known.code AS suggested_code,
        code_label AS suggested_label,
        coalesce(known.episodes, 0) AS popularity,
        levenshtein(
            regexp_replace(upper(unknown.code), '^0*([0-9]+)(\.0*)?$', '\1'),
            regexp_replace(upper(known.code), '^0*([0-9]+)(\.0*)?$', '\1'))::INTEGER AS edits
    FROM unknown
    JOIN (FROM lookup_entries LEFT JOIN uses USING (lookup_name, code)) AS known USING (lookup_name)
    WHERE code_label IS NOT NULL AND edits <= 1
), nearest AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, code, edits) AS candidates
    FROM compared
    QUALIFY row_number()
        OVER (PARTITION BY column_name, code ORDER BY edits, popularity DESC, suggested_code) = 1
)
SELECT
    column_name, code, episodes, suggested_code, suggested_label, edits,
    coalesce(candidates, 0) AS candidates
FROM unknown LEFT JOIN nearest USING (column_name, code)
