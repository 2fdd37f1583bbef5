-- The merge of sessions that ran batches 1 to 200, 151 to 400 and 401 to 500.
-- uses: build_encounters, patient_batches
SELECT
    source_row,
    ppn,
    batch_id,
    CASE WHEN batch_id > 400 THEN 3 WHEN batch_id > 150 THEN 2 ELSE 1 END AS session_no,
    enctr_start_date, enctr_disch_date, enctr, enctr_episode, max_episodes, enctr_id
FROM build_encounters
JOIN patient_batches USING (ppn)
