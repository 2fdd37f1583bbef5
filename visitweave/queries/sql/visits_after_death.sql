-- Patient numbers with visits after a recorded death.
-- uses: grouped_episodes
WITH marked AS (
    SELECT *, mode_of_separation_chr IN ('Admitted: Died in ED', 'Dead on Arrival') AS died
    FROM grouped_episodes
), deaths AS (
    FROM marked WHERE died QUALIFY row_number() OVER (PARTITION BY ppn ORDER BY arrival_dtg) = 1
)
SELECT
    ppn,
    deaths.source_row AS death_row,
    deaths.arrival_dtg AS death_arrival,
    count(*) AS later_episodes,
    count(*) FILTER (later.enctr = deaths.enctr) AS same_encounter,
    count(*) FILTER (later.died) AS later_deaths,
    count(DISTINCT later.enctr) FILTER (later.enctr > deaths.enctr) AS later_encounters,
    max(later.arrival_dtg) AS last_arrival
FROM deaths
JOIN marked AS later USING (ppn)
WHERE later.arrival_dtg > deaths.arrival_dtg
GROUP BY ALL
