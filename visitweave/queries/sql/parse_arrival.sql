-- The arrival time of every reported visit.
-- uses: day_first_times
SELECT source_row, moment AS arrival_dtg
FROM ed_episodes
LEFT JOIN day_first_times ON date_text = arrival_date AND time_text = arrival_time
