-- Occurrences of every token over all lines, the empty token included.
WITH t AS (
    SELECT lower(value) AS low, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS runs
    FROM text_lines
), toks AS (
    SELECT CASE WHEN low = '' THEN ['']
                WHEN regexp_matches(low, '^[^A-Za-z0-9_]') AND len(runs) > 0 THEN list_concat([''], runs)
                ELSE runs END AS tokens
    FROM t
)
SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM toks) GROUP BY word
