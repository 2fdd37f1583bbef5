-- Patients who left untreated, and how many were back within 48 hours and then admitted.
-- uses: valid_episodes
SELECT
    facility,
    triage,
    count(*) AS episodes,
    count(*) FILTER (walked_out) AS walk_outs,
    count(*) FILTER (walked_out AND ppn = 9999999999) AS unidentified,
    count(*) FILTER (walked_out AND back) AS returned,
    count(*) FILTER (walked_out AND back AND admitted) AS admitted_on_return,
    walk_outs / episodes AS walk_out_rate
FROM (
    SELECT
        own.facility,
        list_position(['1', '2', '3', '4', '5'], own.triage_category) AS triage,
        own.mode_of_separation_chr IN ('Departed: Did not wait', 'Departed: Left at own risk')
            AS walked_out,
        own.ppn,
        own.ppn <> 9999999999 AND own.hours_to_next <= 48 AS back,
        starts_with(later.mode_of_separation_chr, 'Admitted') AS admitted
    FROM valid_episodes AS own
    LEFT JOIN valid_episodes AS later ON later.source_row = own.next_row
)
GROUP BY facility, triage
