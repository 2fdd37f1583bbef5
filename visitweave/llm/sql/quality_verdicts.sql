-- The measurements are taken on one row per word, and repeated windows are compared as text.
WITH split AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT *,
           word = lead(word) OVER (PARTITION BY doc_id ORDER BY place) AS stutters,
           CASE WHEN count(*) OVER ahead = 8 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
judged AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM judged
),
by_word AS (
    SELECT doc_id,
           count(word) FILTER (repeated) AS n_repeat_words,
           count(word) FILTER (stutters) AS n_stutters,
           count(word) FILTER (lower(trim(word, '.,;:!?"''()')) IN (
               'asshole', 'bastard', 'bitch', 'clown', 'cretin', 'disgusting', 'dumbass', 'idiot',
               'idiots', 'imbecile', 'jerk', 'loser', 'losers', 'moron', 'morons', 'pathetic', 'scum',
               'scumbag', 'stupid', 'trash', 'worthless'
           )) AS n_insults
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
),
measured AS (
    SELECT by_word.*,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(body, '!')) AS n_exclamations,
           len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) AS n_broken
    FROM split JOIN by_word USING (doc_id)
),
ledger AS (
    SELECT *,
           (n_words < 20)::BIGINT
           + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
           + 4 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
           + 8 * (100 * n_stutters > 25 * n_words)::BIGINT
           + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
           + 32 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 64 * (100 * n_letters < 50 * word_chars)::BIGINT
           + 128 * (100 * n_capitals > 40 * n_letters)::BIGINT
           + 256 * (100 * n_exclamations > 25 * n_words)::BIGINT
           + 512 * (100 * n_broken > word_chars)::BIGINT
           + 1024 * (n_insults > 1 AND 1000 * n_insults > 3 * n_words)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       failure_bits = 0 AS kept,
       failure_bits,
       3 AS policy_version
FROM ledger
