-- Patients in order of first appearance, cut into 500 batches.
SELECT
    *,
    greatest(1, ceil((patient_no - 1) * 500 / greatest(count(*) OVER () - 1, 1)))::INTEGER
        AS batch_id
FROM (
    SELECT row_number() OVER (ORDER BY min(source_row)) AS patient_no, ppn, min(source_row)
        AS first_row
    FROM ed_episodes
    GROUP BY ppn
)
