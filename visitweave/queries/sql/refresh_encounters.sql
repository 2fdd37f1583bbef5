-- The encounters of the merged table, marking the patients that the updates touched.
-- uses: merge_episode_updates, day_first_times, lookup_entries, transfer_labels
WITH prepared AS (
    SELECT
        *,
        moment AS arrival_dtg,
        (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Mode of Separation (ED)'
            AND code IS NOT DISTINCT FROM mode_of_separation) AS separation,
        (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Facility'
            AND code IS NOT DISTINCT FROM facility_identifier) AS facility
    FROM (
        SELECT * REPLACE (
            nullif(nullif(trim(mode_of_separation, E' \t'), ''), 'NA') AS mode_of_separation,
            nullif(nullif(trim(facility_identifier, E' \t'), ''), 'NA') AS facility_identifier)
        FROM merge_episode_updates
    )
    JOIN day_first_times ON date_text = arrival_date AND time_text = arrival_time
    QUALIFY row_number() OVER (PARTITION BY ppn, moment ORDER BY origin, origin_row) = 1
), flagged AS (
    SELECT
        *,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND INTERVAL 12 HOURS FOLLOWING) - 1
            AS lag_dist,
        (lag(separation) OVER timeline IN (FROM transfer_labels)
            AND lag(facility) OVER timeline <> facility
            AND lead(arrival_dtg) OVER timeline < arrival_dtg + INTERVAL 24 HOURS) IS TRUE AS linked
    FROM prepared
    WHERE ppn IS NOT NULL AND arrival_dtg IS NOT NULL
    WINDOW timeline AS (PARTITION BY ppn ORDER BY arrival_dtg)
), counted AS (
    SELECT *, count(*) FILTER (lag_dist <> 1 AND NOT linked) OVER (
        PARTITION BY ppn ORDER BY arrival_dtg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS provisional
    FROM flagged
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY ppn ORDER BY merged) AS enctr
    FROM (
        SELECT *, min(provisional) FILTER (lag_dist = 0)
            OVER (PARTITION BY ppn ORDER BY arrival_dtg DESC) AS merged
        FROM counted
    )
), touched AS (
    SELECT ppn FROM ed_episodes SEMI JOIN deciding_updates USING (project_recnum)
    UNION
    SELECT ppn FROM deciding_updates WHERE change_type = 'upsert'
)
SELECT
    ppn,
    arrival_dtg,
    project_recnum,
    min(arrival_dtg) OVER encounter AS enctr_start_date,
    max(arrival_dtg) OVER encounter + INTERVAL 12 HOURS AS enctr_disch_date,
    enctr,
    row_number() OVER (encounter ORDER BY arrival_dtg) AS enctr_episode,
    count(*) OVER encounter AS max_episodes,
    concat(ppn, count(*) OVER encounter, enctr) AS enctr_id,
    (ppn IN (FROM touched)) IS TRUE AS regrouped
FROM numbered
WINDOW encounter AS (PARTITION BY ppn, enctr)
