-- The twenty most frequent non-empty words, ties by word.
WITH c AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM text_lines)
    GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
