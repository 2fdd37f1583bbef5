-- The moment that each pair of date and time text in the visits and updates names.
SELECT date_text, time_text, try(make_timestamp(year, month, day, hour, minute, second)) AS moment
FROM (
    SELECT
        date_text,
        time_text,
        try_cast(d.day AS INTEGER) AS day,
        coalesce(
            try_cast(trim(d.month, '/') AS UTINYINT),
            list_position(
                ['jan', 'feb', 'mar', 'apr', 'may', 'jun',
                 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                lower(trim(d.month, '-')))) AS month,
        try_cast(d.year AS INTEGER)
            + CASE WHEN length(d.year) = 4 THEN 0 WHEN d.year <= '68' THEN 2000 ELSE 1900 END
                AS year,
        try_cast(t.hour AS INTEGER) AS hour,
        try_cast(t.minute AS INTEGER) AS minute,
        try_cast(t.second AS INTEGER) AS second
    FROM (
        SELECT
            *,
            regexp_extract(
                trim(date_text, E' \t'),
                '^([0-9]{1,2})(/[0-9]{1,2}/|-[A-Za-z]{3}-|[A-Za-z]{3})([0-9]{4}|[0-9]{2})$',
                ['day', 'month', 'year']) AS d,
            regexp_extract(
                trim(time_text, E' \t'),
                '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                ['hour', 'minute', 'second']) AS t
        FROM (
            SELECT arrival_date AS date_text, arrival_time AS time_text FROM ed_episodes
            UNION SELECT departure_date, departure_time FROM ed_episodes
            UNION SELECT arrival_date, arrival_time FROM episode_updates
        )
    )
)
WHERE hour <= 23 AND minute <= 59 AND second <= 59
