-- Returns within 72 hours and 30 days, per facility and year.
-- uses: encounter_table
SELECT
    last_facility AS facility,
    year(enctr_disch_date)::INTEGER AS disch_year,
    count(*) AS encounters,
    count(*) FILTER (wait <= INTERVAL 72 HOURS) AS returns_72h,
    count(*) FILTER (wait <= INTERVAL 720 HOURS) AS returns_30d,
    count(*) FILTER (wait <= INTERVAL 720 HOURS AND returned_to <> last_facility) AS elsewhere_30d,
    returns_30d / encounters AS rate_30d
FROM (
    SELECT
        *,
        lead(enctr_start_date) OVER timeline - enctr_disch_date AS wait,
        lead(first_facility) OVER timeline AS returned_to
    FROM encounter_table
    WINDOW timeline AS (PARTITION BY ppn ORDER BY enctr)
)
GROUP BY facility, disch_year
