-- Running count of on-time readings per counter, reported after more than 60 s of silence; a reading is
-- late 5 s behind the highest event time delivered before it.
WITH seen AS (
    SELECT *, max("timestamp") OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM counter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), ordered AS (
    SELECT name, "timestamp", first_value(value) OVER w + row_number() OVER w - 1 AS count,
           lead("timestamp") OVER w AS next_ts
    FROM seen WHERE hi IS NULL OR "timestamp" > hi - 5000
    WINDOW w AS (PARTITION BY name ORDER BY "timestamp", seq)
)
SELECT name, CAST(count AS DOUBLE) AS count, "timestamp" + 60000 AS report_time
FROM ordered
WHERE next_ts IS NULL OR next_ts - "timestamp" > 60000
