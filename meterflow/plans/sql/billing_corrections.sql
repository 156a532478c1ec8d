-- Daily consumption per tag as known at the end of each day, and over the whole table.
WITH kept AS (
    SELECT tag, value, "timestamp" AS t, seq, "timestamp" // 86400000 AS d, epoch_ms(received_at) // 86400000 AS received
    FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), days AS (
    SELECT tag, d, count(*) FILTER (received > d) AS late_readings FROM kept GROUP BY tag, d
), known AS (
    SELECT days.tag, days.d AS bill_day, kept.d, value,
           lag(value) OVER (PARTITION BY days.tag, days.d ORDER BY t, seq) AS previous
    FROM days JOIN kept ON days.tag IS NOT DISTINCT FROM kept.tag AND kept.received <= days.d AND kept.d <= days.d
), billed AS (
    SELECT tag, bill_day, sum(CASE WHEN previous IS NULL THEN 0 WHEN value >= previous THEN value - previous ELSE value END) AS billed
    FROM known WHERE d = bill_day GROUP BY tag, bill_day
), steps AS (
    SELECT tag, d, value, lag(value) OVER (PARTITION BY tag ORDER BY t, seq) AS previous FROM kept
), actual AS (
    SELECT tag, d, sum(CASE WHEN previous IS NULL THEN 0 WHEN value >= previous THEN value - previous ELSE value END) AS actual
    FROM steps GROUP BY tag, d
)
SELECT days.tag, CAST(make_timestamp(days.d * 86400000000) AS DATE) AS day, coalesce(billed, 0) AS billed, actual, late_readings
FROM days JOIN actual ON days.tag IS NOT DISTINCT FROM actual.tag AND days.d = actual.d
LEFT JOIN billed ON days.tag IS NOT DISTINCT FROM billed.tag AND days.d = billed.bill_day
