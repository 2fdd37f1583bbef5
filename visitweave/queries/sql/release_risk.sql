-- How many patients share their whole list of visits, at each level of knowledge.
-- uses: valid_episodes
WITH known AS (
    SELECT ppn, arrival_dtg, [
        (CASE WHEN age_recode BETWEEN 0 AND 119 THEN least(age_recode // 10 * 10, 90) END)::VARCHAR,
        triage_chr,
        mode_of_separation_chr,
        (arrival_dtg::DATE - lag(arrival_dtg::DATE) OVER timeline)::VARCHAR,
        date_diff('second', lag(arrival_dtg) OVER timeline, arrival_dtg)::VARCHAR
    ] AS facts
    FROM valid_episodes
    WINDOW timeline AS (PARTITION BY ppn ORDER BY arrival_dtg)
), profiles AS (
    SELECT knowledge, len(profile) AS visits, count(*) AS holders
    FROM (
        SELECT knowledge, list(facts[:level] ORDER BY arrival_dtg) AS profile
        FROM known, (
            VALUES ('age', 1), ('triage', 2), ('separation', 3), ('days', 4), ('seconds', 5)
        ) AS levels (knowledge, level)
        GROUP BY knowledge, ppn
    )
    GROUP BY knowledge, profile
)
SELECT
    knowledge,
    visits,
    sum(holders)::BIGINT AS patients,
    count(*) AS profiles,
    count(*) FILTER (holders = 1) AS unique_patients,
    sum(if(holders < 5, holders, 0))::BIGINT AS rare_patients,
    unique_patients / patients AS unique_share
FROM profiles
GROUP BY knowledge, ROLLUP (visits)
