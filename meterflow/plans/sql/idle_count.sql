-- Running count per counter (first value, then +1 per row), reported after more than 60 s of silence.
WITH ordered AS (
    SELECT name, "timestamp",
           first_value(value) OVER w + row_number() OVER w - 1 AS count,
           lead("timestamp") OVER w AS next_ts
    FROM counter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    WINDOW w AS (PARTITION BY name ORDER BY "timestamp", seq)
)
SELECT name, CAST(count AS DOUBLE) AS count, "timestamp" + 60000 AS report_time
FROM ordered
WHERE next_ts IS NULL OR next_ts - "timestamp" > 60000
