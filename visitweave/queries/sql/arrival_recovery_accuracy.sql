-- Per facility, how well known arrivals come back when their date or their time is hidden.
-- uses: arrival_clues
SELECT
    facility AS facility_identifier,
    reliable,
    count(stay) AS tested,
    count(*) FILTER (date_from_departure = day + clock) AS dates_right,
    count(miss) AS times_estimated,
    count(*) FILTER (miss <= 3600) AS times_within_hour,
    avg(miss) / 60 AS mean_error_minutes
FROM (SELECT *, abs(time_from_stay - day - clock) AS miss FROM arrival_clues)
GROUP BY facility, reliable
