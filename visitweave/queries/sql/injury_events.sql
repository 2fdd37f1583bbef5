-- Injury encounters in events, from all linked pairs and their transitive closure.
-- uses: grouped_episodes
WITH RECURSIVE injured AS (
    SELECT ppn, enctr, enctr_start_date, enctr_disch_date,
        list(left(ed_diagnosis_code_updated, 3)) AS injuries
    FROM grouped_episodes
    WHERE regexp_matches(ed_diagnosis_code_updated, '^[ST]')
    GROUP BY ALL
), links AS (
    SELECT ppn, one.enctr AS one, other.enctr AS other
    FROM injured AS one JOIN injured AS other USING (ppn)
    WHERE ppn <> 9999999999
        AND list_has_any(one.injuries, other.injuries)
        AND greatest(one.enctr_start_date, other.enctr_start_date)
            <= least(one.enctr_disch_date, other.enctr_disch_date) + INTERVAL 720 HOURS
), reached AS (
    SELECT ppn, enctr, enctr AS one FROM injured
    UNION
    SELECT ppn, enctr, other FROM reached JOIN links USING (ppn, one)
)
SELECT
    ppn,
    enctr,
    dense_rank() OVER (PARTITION BY ppn ORDER BY opener) AS event_no,
    row_number() OVER (event ORDER BY enctr) AS event_encounter,
    count(*) OVER event AS event_size,
    min(enctr_start_date) OVER event AS event_start,
    max(enctr_disch_date) OVER event AS event_end
FROM injured
JOIN (SELECT ppn, enctr, min(one) AS opener FROM reached GROUP BY ALL) USING (ppn, enctr)
WINDOW event AS (PARTITION BY ppn, opener)
