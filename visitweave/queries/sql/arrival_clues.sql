-- For every reported visit, in seconds: its day, time of day and departure, and the two arrivals
-- that the departure points to.
WITH visits AS (
    SELECT
        source_row,
        ppn,
        nullif(nullif(trim(facility_identifier, E' \t'), ''), 'NA') AS facility,
        nullif(nullif(trim(triage_category, E' \t'), ''), 'NA') AS triage,
        trim(COLUMNS('^(arrival|departure)_(date|time)$'), E' \t')
    FROM ed_episodes
), days AS (
    SELECT text, nullif(epoch(try(make_date(
        try_cast(d.year AS INTEGER)
            + CASE WHEN length(d.year) = 4 THEN 0 WHEN d.year <= '68' THEN 2000 ELSE 1900 END,
        coalesce(
            try_cast(trim(d.month, '/') AS UTINYINT),
            month(try_strptime(trim(d.month, '-'), '%b'))),
        try_cast(d.day AS INTEGER))))::BIGINT, 0) AS seconds
    FROM (
        SELECT text, regexp_extract(
            text,
            '^([0-9]{1,2})(/[0-9]{1,2}/|-[A-Za-z]{3}-|[A-Za-z]{3})([0-9]{4}|[0-9]{2})$',
            ['day', 'month', 'year']) AS d
        FROM (SELECT arrival_date AS text FROM visits UNION SELECT departure_date FROM visits)
    )
), clocks AS (
    SELECT text, 3600 * parts[1] + 60 * parts[2] + parts[3] AS seconds
    FROM (
        SELECT text, try_cast(string_split(text, ':') AS INTEGER[]) AS parts
        FROM (SELECT arrival_time AS text FROM visits UNION SELECT departure_time FROM visits)
        WHERE regexp_full_match(text, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
    )
), ends AS (
    SELECT
        source_row,
        ppn,
        facility,
        triage,
        (SELECT seconds FROM days WHERE text = arrival_date) AS day,
        (SELECT seconds FROM clocks WHERE text = arrival_time) AS clock,
        (SELECT seconds FROM days WHERE text = departure_date)
            + (SELECT seconds FROM clocks WHERE text = departure_time) AS departure
    FROM visits
), habits AS (
    SELECT
        *,
        coalesce(avg((stay BETWEEN 0 AND 86399)::INTEGER) OVER (PARTITION BY facility), 0) >= 0.9
            AS reliable,
        (60 * if(
            count(stay_minutes) OVER (PARTITION BY facility, triage) >= 20,
            median(stay_minutes) OVER (PARTITION BY facility, triage),
            median(stay_minutes) OVER (PARTITION BY triage)))::BIGINT AS usual_stay
    FROM (
        SELECT
            *,
            departure - day - clock AS stay,
            if(stay BETWEEN 0 AND 86399, stay // 60, NULL) AS stay_minutes
        FROM ends
    )
)
SELECT
    *,
    floor((departure - clock) / 86400)::BIGINT * 86400 + clock AS date_from_departure,
    CASE WHEN departure >= day AND departure < day + 2 * 86400 AND usual_stay IS NOT NULL THEN
        day + least(greatest(departure - usual_stay - day, 0), 86399) // 60 * 60
    END AS time_from_stay
FROM habits
