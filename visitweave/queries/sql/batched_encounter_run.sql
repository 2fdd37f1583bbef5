-- What each batch holds after a run of batches 1 to 100 and a run of the rest.
-- uses: build_encounters, patient_batches
SELECT
    batch_id,
    if(batch_id <= 100, 1, 2) AS run_no,
    count(DISTINCT ppn) AS patients,
    count(*) AS episodes,
    count(DISTINCT (ppn, enctr)) AS encounters,
    max(max_episodes) AS largest_encounter
FROM build_encounters
JOIN patient_batches USING (ppn)
GROUP BY batch_id
