-- The neighbouring visits on which the two transfer rules disagree.
-- uses: grouped_episodes, encounters_documented_rule
SELECT
    coded.source_row,
    coded.previous_row,
    coded.ppn,
    if(coded.enctr_episode > 1, 'as_coded', 'documented') AS joined_by,
    coded.hours_since_previous AS gap_hours,
    previous.mode_of_separation_chr AS previous_separation,
    coded.previous_facility,
    coded.facility
FROM grouped_episodes AS coded
JOIN encounters_documented_rule AS documented ON documented.source_row = coded.source_row
JOIN valid_episodes AS previous ON previous.source_row = coded.previous_row
WHERE (coded.enctr_episode > 1) <> (documented.enctr_episode > 1)
