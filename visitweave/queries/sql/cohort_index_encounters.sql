-- The earliest encounter that touches each enrolment's index date or the week after.
-- uses: enrolments, encounter_table
SELECT
    enrolments.*,
    enctr,
    enctr_start_date,
    enctr_disch_date,
    max_episodes,
    (enctr_start_date::DATE - index_date)::INTEGER AS days_to_start,
    last_facility AS final_facility
FROM enrolments
LEFT JOIN encounter_table ON encounter_table.ppn = enrolments.ppn
    AND enctr_disch_date::DATE >= index_date AND enctr_start_date::DATE <= index_date + 7
QUALIFY row_number() OVER (PARTITION BY study, enrolments.ppn, index_date ORDER BY enctr) = 1
