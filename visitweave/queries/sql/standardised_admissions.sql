-- Each facility's admissions against those expected for its case mix.
-- uses: grouped_episodes
WITH starts AS (
    SELECT
        facility,
        CASE WHEN age_recode BETWEEN 0 AND 119 THEN age_recode // 10 END AS decade,
        list_position(['1', '2', '3', '4', '5'], triage_category) AS triage,
        ed_diagnosis_code_updated[1] AS diagnosis_group,
        bool_or(starts_with(mode_of_separation_chr, 'Admitted')) OVER (PARTITION BY ppn, enctr)
            IS TRUE AS admitted
    FROM grouped_episodes
    QUALIFY enctr_episode = 1
), rated AS (
    SELECT *, avg(admitted::INTEGER) OVER (PARTITION BY decade, triage, diagnosis_group) AS rate
    FROM starts
)
SELECT
    facility,
    count(*) AS encounters,
    count(*) FILTER (admitted) AS admissions,
    sum(rate) AS expected_admissions,
    admissions / nullif(expected_admissions, 0) AS admission_ratio,
    (admissions - expected_admissions) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM rated
GROUP BY facility
