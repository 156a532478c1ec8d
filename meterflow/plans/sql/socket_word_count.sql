-- Occurrences of every non-empty word over all lines.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
