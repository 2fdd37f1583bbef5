-- Patients with four or more encounters in some rolling year.
-- uses: encounter_table
SELECT
    ppn,
    min(started) FILTER (recent >= 4) AS first_qualified_at,
    max(recent) AS peak_encounters,
    first(started ORDER BY recent DESC, started) AS peak_at,
    count(*) AS encounters
FROM (
    SELECT ppn, own.enctr_start_date AS started, count(*) AS recent
    FROM encounter_table AS own
    JOIN encounter_table AS other USING (ppn)
    WHERE other.enctr <= own.enctr AND other.enctr_start_date > started - INTERVAL 365 DAYS
    GROUP BY ALL
)
GROUP BY ppn
HAVING peak_encounters >= 4
