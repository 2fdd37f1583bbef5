-- The ten commonest final diagnoses in each area and year.
-- uses: grouped_episodes
SELECT
    area,
    start_year,
    row_number() OVER (place ORDER BY count(*) DESC, diagnosis)::INTEGER AS rank_no,
    diagnosis,
    count(*) AS encounters,
    count(*) / sum(count(*)) OVER place AS encounter_share
FROM (
    SELECT
        first(area_identifier_chr ORDER BY arrival_dtg) AS area,
        year(min(arrival_dtg))::INTEGER AS start_year,
        arg_max(ed_diagnosis_code_updated, arrival_dtg) AS diagnosis
    FROM grouped_episodes
    GROUP BY ppn, enctr
)
WHERE diagnosis IS NOT NULL
GROUP BY area, start_year, diagnosis
WINDOW place AS (PARTITION BY area, start_year)
QUALIFY rank_no <= 10
