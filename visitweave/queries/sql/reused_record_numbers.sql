-- Record numbers that stand for more than one visit.
-- uses: cleaned_visits
SELECT
    project_recnum,
    count(*) AS records,
    count(DISTINCT (ppn, arrival_dtg)) AS visits,
    count(DISTINCT ppn) > 1 AS several_patients,
    min(source_row) AS first_row
FROM cleaned_visits
WHERE project_recnum IS NOT NULL
GROUP BY project_recnum
HAVING visits > 1
