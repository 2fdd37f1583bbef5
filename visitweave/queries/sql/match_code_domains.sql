-- How well each code list explains each column that holds any of its codes.
-- uses: cleaned_visits
WITH cells AS (
    SELECT
        column_name,
        value,
        regexp_replace(value, '^0*([0-9]+)(\.0*)?$', '\1') AS number,
        count(*) OVER (PARTITION BY column_name) AS filled
    FROM (
        UNPIVOT cleaned_visits
        ON COLUMNS(* EXCLUDE (
            source_row, project_recnum, ppn, age_recode, arrival_dtg, arrival_date, arrival_time))
        INTO NAME column_name VALUE value
    )
),
lists AS (
    SELECT
        lookup_name,
        regexp_replace(code, '^0*([0-9]+)(\.0*)?$', '\1') AS number,
        list(code) AS spellings,
        count(*) OVER (PARTITION BY lookup_name) AS codes
    FROM (
        SELECT nullif(nullif(trim(COLUMNS(*), E' \t'), ''), 'NA')
        FROM (
            SELECT domain_item_name, domain_value_code
            FROM code_dictionary
            WHERE trim(domain_item_name, E' \t') <> 'Facility'
            UNION ALL
            SELECT 'Facility', facility_code FROM facility_list
        ) AS listings (lookup_name, code)
    )
    WHERE lookup_name IS NOT NULL AND code IS NOT NULL
    GROUP BY lookup_name, number
),
matches AS (
    SELECT
        column_name,
        lookup_name,
        filled,
        count(*) AS listed,
        count(*) FILTER (list_contains(spellings, value)) AS listed_exactly,
        codes,
        count(DISTINCT number) AS used_codes,
        regexp_extract_all(lower(column_name), '[a-z0-9]+') AS column_words,
        regexp_extract_all(lower(lookup_name), '[a-z0-9]+') AS lookup_words
    FROM cells
    JOIN lists USING (number)
    GROUP BY column_name, lookup_name, filled, codes
)
SELECT
    * EXCLUDE (column_words, lookup_words),
    len(list_intersect(column_words, lookup_words)) / list_unique(column_words || lookup_words)
        AS name_likeness,
    listed / filled * (used_codes / codes + name_likeness) / 2 AS fit,
    row_number() OVER (PARTITION BY column_name ORDER BY fit DESC, lookup_name) AS place
FROM matches
