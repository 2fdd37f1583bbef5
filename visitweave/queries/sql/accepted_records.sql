-- The accepted lines with their arrival.
-- uses: delivered_times
SELECT read_episode_extracts.*, moment AS arrival_dtg
FROM read_episode_extracts
LEFT JOIN delivered_times ON date_text = arrival_date AND time_text = arrival_time
WHERE status = 'accepted'
