-- Monthly visits, encounters, patients and admissions at four grains.
-- uses: grouped_episodes
SELECT
    CASE grouping(month_start, area, facility)
        WHEN 0 THEN 'facility' WHEN 1 THEN 'area' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    month_start,
    area,
    facility,
    count(*) AS episodes,
    count(*) FILTER (enctr_episode = 1) AS encounters,
    count(DISTINCT ppn) AS patients,
    count(*) FILTER (admitted) AS admitted_episodes,
    count(*) FILTER (admitted AND admission_no = 1) AS admissions
FROM (
    SELECT
        *,
        date_trunc('month', arrival_dtg)::DATE AS month_start,
        area_identifier_chr AS area,
        starts_with(mode_of_separation_chr, 'Admitted') AS admitted,
        row_number() OVER (PARTITION BY ppn, enctr, admitted ORDER BY arrival_dtg) AS admission_no
    FROM grouped_episodes
)
GROUP BY ROLLUP (month_start, area, facility)
HAVING episodes > 0
