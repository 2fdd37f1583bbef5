-- Per file: how its layout fits, its lines by status, and the period that it covers.
-- uses: accepted_records
SELECT
    file_name,
    len(names)::INTEGER AS header_fields,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'bad_header') AS bad_header,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'bad_number') AS bad_number,
    min(arrival_dtg) AS first_arrival,
    max(arrival_dtg) AS last_arrival
FROM file_layouts
LEFT JOIN read_episode_extracts USING (file_name)
LEFT JOIN (SELECT line_id, arrival_dtg FROM accepted_records) USING (line_id)
GROUP BY file_name, names, missing, extra
