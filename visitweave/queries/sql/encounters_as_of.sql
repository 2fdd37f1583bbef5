-- The encounters as they stood on 15 February 2025, beside those after all updates.
-- uses: episode_history, day_first_times, lookup_entries, transfer_labels
WITH reported AS (
    SELECT 'stored' AS origin, source_row AS origin_row, * EXCLUDE (source_row) FROM ed_episodes
    UNION ALL BY NAME
    SELECT DISTINCT
        'update' AS origin, update_seq AS origin_row, * EXCLUDE (update_seq, received_at, change_type)
    FROM episode_updates
), cleaned AS (
    SELECT
        origin, origin_row, project_recnum, ppn, age_recode, moment AS arrival_dtg,
        nullif(nullif(trim(
            COLUMNS(* EXCLUDE (
                origin, origin_row, project_recnum, ppn, age_recode, moment, date_text, time_text)),
            E' \t'), ''), 'NA')
    FROM reported
    JOIN day_first_times ON date_text = arrival_date AND time_text = arrival_time
    WHERE ppn IS NOT NULL AND moment IS NOT NULL
), held AS (
    SELECT 'then' AS time, origin, origin_row
    FROM episode_history
    WHERE NOT is_deleted
        AND (valid_from > '2025-02-15') IS NOT TRUE AND (valid_to <= '2025-02-15') IS NOT TRUE
    UNION ALL
    SELECT 'now', origin, origin_row FROM episode_history WHERE NOT is_deleted AND valid_to IS NULL
), prepared AS (
    SELECT
        time, ppn, arrival_dtg,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (time, origin, origin_row))))::VARCHAR AS content,
        (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Mode of Separation (ED)'
            AND code IS NOT DISTINCT FROM mode_of_separation) AS separation,
        (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Facility'
            AND code IS NOT DISTINCT FROM facility_identifier) AS facility
    FROM held JOIN cleaned USING (origin, origin_row)
    QUALIFY row_number() OVER (PARTITION BY time, ppn, arrival_dtg ORDER BY origin, origin_row) = 1
), flagged AS (
    SELECT
        *,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND INTERVAL 12 HOURS FOLLOWING) - 1
            AS lag_dist,
        (lag(separation) OVER timeline IN (FROM transfer_labels)
            AND lag(facility) OVER timeline <> facility
            AND lead(arrival_dtg) OVER timeline < arrival_dtg + INTERVAL 24 HOURS) IS TRUE AS linked
    FROM prepared
    WINDOW timeline AS (PARTITION BY time, ppn ORDER BY arrival_dtg)
), counted AS (
    SELECT *, count(*) FILTER (lag_dist <> 1 AND NOT linked) OVER (
        PARTITION BY time, ppn ORDER BY arrival_dtg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS provisional
    FROM flagged
), encounters AS (
    SELECT
        time, ppn,
        min(arrival_dtg) AS enctr_start_date,
        row_number() OVER (PARTITION BY time, ppn ORDER BY merged) AS enctr,
        count(*) AS episodes,
        max(arrival_dtg) + INTERVAL 12 HOURS AS disch,
        list(arrival_dtg ORDER BY arrival_dtg) AS arrivals,
        list(content ORDER BY arrival_dtg) AS contents
    FROM (
        SELECT *, min(provisional) FILTER (lag_dist = 0)
            OVER (PARTITION BY time, ppn ORDER BY arrival_dtg DESC) AS merged
        FROM counted
    )
    GROUP BY time, ppn, merged
)
SELECT
    ppn,
    enctr_start_date,
    earlier.enctr AS enctr_then,
    earlier.episodes AS episodes_then,
    earlier.disch AS disch_then,
    ppn::VARCHAR || earlier.episodes || earlier.enctr AS id_then,
    later.enctr AS enctr_now,
    later.episodes AS episodes_now,
    later.disch AS disch_now,
    ppn::VARCHAR || later.episodes || later.enctr AS id_now,
    CASE
        WHEN earlier.enctr IS NULL THEN 'added'
        WHEN later.enctr IS NULL THEN 'removed'
        WHEN earlier.arrivals <> later.arrivals THEN 'regrouped'
        WHEN earlier.contents <> later.contents THEN 'corrected'
        WHEN earlier.enctr <> later.enctr THEN 'renumbered'
        ELSE 'unchanged'
    END AS change_kind
FROM (FROM encounters WHERE time = 'then') AS earlier
FULL JOIN (FROM encounters WHERE time = 'now') AS later USING (ppn, enctr_start_date)
