-- Counter snapshots, then a count (first snapshot value, +1 per snapshot) reported when snapshots stop.
WITH snaps AS (
    SELECT name, min(value) AS value, ("timestamp" // 60000 + 1) * 60000 AS window_end
    FROM counter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY name, window_end
), ordered AS (
    SELECT name, window_end,
           first_value(value) OVER w + row_number() OVER w - 1 AS count,
           lead(window_end) OVER w AS next_end
    FROM snaps
    WINDOW w AS (PARTITION BY name ORDER BY window_end)
)
SELECT name, CAST(count AS DOUBLE) AS count, window_end + 60000 AS report_time
FROM ordered
WHERE next_end IS NULL OR next_end - window_end > 60000
