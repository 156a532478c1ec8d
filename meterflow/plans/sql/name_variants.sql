-- Stored names sharing a canonical form (edge white space removed, upper case) with another spelling.
WITH names AS (
    SELECT name, upper(regexp_replace(name, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS canonical,
           count(*) AS rows
    FROM meter_readings GROUP BY name
)
SELECT canonical, name, rows
FROM (SELECT *, count(*) OVER (PARTITION BY canonical) AS spellings FROM names)
WHERE spellings > 1
