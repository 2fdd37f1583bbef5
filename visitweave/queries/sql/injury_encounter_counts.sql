-- Injuries by year and age, counted by encounter and by visit.
-- uses: grouped_episodes
SELECT
    start_year,
    CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_band,
    count(*) AS encounters,
    count(DISTINCT ppn) AS patients,
    sum(injuries)::BIGINT AS injury_episodes,
    count(*) FILTER (facilities > 1) AS multi_facility,
    injury_episodes / encounters AS overcount
FROM (
    SELECT
        ppn,
        year(min(arrival_dtg))::INTEGER AS start_year,
        first(age_recode ORDER BY arrival_dtg) AS age,
        count(*) FILTER (regexp_matches(ed_diagnosis_code_updated, '^[ST]')) AS injuries,
        count(DISTINCT facility) AS facilities
    FROM grouped_episodes
    GROUP BY ppn, enctr
)
WHERE injuries > 0
GROUP BY start_year, age_band
