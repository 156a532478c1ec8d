-- One row per token: runs of ASCII word characters of the lower-cased line, with a leading
-- empty token when the line is empty or starts with a separator and still holds a word.
WITH t AS (
    SELECT line_id, lower(value) AS low, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS runs
    FROM text_lines
), toks AS (
    SELECT line_id,
           CASE WHEN low = '' THEN ['']
                WHEN regexp_matches(low, '^[^A-Za-z0-9_]') AND len(runs) > 0 THEN list_concat([''], runs)
                ELSE runs END AS tokens
    FROM t
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, tokens[i] AS word
FROM toks, range(1, len(tokens) + 1) AS r(i)
