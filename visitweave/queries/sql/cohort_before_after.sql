-- Each enrolment's encounters in the year before and the year after its index date.
-- uses: enrolments, encounter_table
SELECT
    study,
    ppn,
    index_date,
    count(*) FILTER (days BETWEEN -365 AND -1) AS encounters_before,
    count(*) FILTER (days = 0) AS encounters_on_day,
    count(*) FILTER (days BETWEEN 1 AND 365) AS encounters_after,
    coalesce(sum(max_episodes) FILTER (days BETWEEN -365 AND -1), 0)::BIGINT AS episodes_before,
    coalesce(sum(max_episodes) FILTER (days BETWEEN 1 AND 365), 0)::BIGINT AS episodes_after,
    min(days) FILTER (days > 0)::INTEGER AS days_to_next
FROM (
    SELECT *, enctr_start_date::DATE - index_date AS days
    FROM enrolments
    LEFT JOIN encounter_table USING (ppn)
)
GROUP BY ALL
