-- Lowest reading per counter and 60 s window, labelled CUMULATIVE, with the window end and row count.
SELECT name, 'CUMULATIVE' AS label, min(value) AS value,
       ("timestamp" // 60000 + 1) * 60000 AS window_end, count(*) AS rows
FROM counter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY name, window_end
