-- How every reported visit ended.
-- uses: decode_codes, transfer_labels
SELECT
    source_row,
    mode_of_separation_chr,
    CASE
        WHEN mode_of_separation_chr IN (FROM transfer_labels) THEN 'transfer'
        -- The separation labels at which emergency care ended.
        WHEN mode_of_separation_chr IN (
            'Admitted & discharged as inpatient within ED',
            'Admitted: Left at own risk',
            'Admitted to Ward/inpatient unit, not a Critical Care Ward',
            'Admitted: Died in ED',
            'Admitted: To Critical Care Ward (including ICU1/ICU2/CCU/COU/NICU)',
            'Admitted: Via Operating Suite',
            'Dead on Arrival',
            'Departed: Did not wait',
            'Departed: Left at own risk',
            'Departed: Treatment completed') THEN 'terminal'
        ELSE 'other'
    END AS separation_class
FROM decode_codes
