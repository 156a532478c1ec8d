-- Every occurrence of a non-empty word with the word's count so far, in line and position order.
WITH t AS (
    SELECT line_id, lower(value) AS low, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS runs
    FROM text_lines
), toks AS (
    SELECT line_id,
           CASE WHEN low = '' THEN ['']
                WHEN regexp_matches(low, '^[^A-Za-z0-9_]') AND len(runs) > 0 THEN list_concat([''], runs)
                ELSE runs END AS tokens
    FROM t
), occ AS (
    SELECT line_id, CAST(i - 1 AS INTEGER) AS position, tokens[i] AS word
    FROM toks, range(1, len(tokens) + 1) AS r(i)
)
SELECT line_id, position, word, row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM occ WHERE word <> ''
