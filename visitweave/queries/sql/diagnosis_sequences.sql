-- Frequent sequences of final diagnoses, each grown from its earliest end in every history.
-- uses: grouped_episodes
WITH RECURSIVE diagnosed AS (
    SELECT ppn, enctr, arg_max(ed_diagnosis_code_updated, arrival_dtg) AS code
    FROM grouped_episodes
    WHERE ppn <> 9999999999 AND ed_diagnosis_code_updated IS NOT NULL
    GROUP BY ALL
), everyone AS (
    SELECT count(DISTINCT ppn) AS total FROM diagnosed
), held AS (
    SELECT DISTINCT
        ppn, []::VARCHAR[] AS sequence, 0::BIGINT AS ends_at, total AS patients, total AS began
    FROM diagnosed, everyone
    UNION ALL
    SELECT ppn, sequence, ends_at, count(*) OVER (PARTITION BY sequence) AS holders, began
    FROM (
        SELECT ppn, list_append(sequence, code) AS sequence, min(enctr) AS ends_at, patients AS began
        FROM held JOIN diagnosed USING (ppn)
        WHERE enctr > ends_at
        GROUP BY ALL
    ), everyone
    QUALIFY holders >= 10 AND 1000 * holders >= total
)
SELECT DISTINCT
    array_to_string(sequence, ' > ') AS diagnoses,
    len(sequence)::INTEGER AS codes,
    patients,
    patients / total AS support,
    patients / began AS confidence
FROM held, everyone
WHERE len(sequence) > 1
