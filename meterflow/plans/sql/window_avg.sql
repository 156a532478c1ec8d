-- Average temperature per sensor and 15 s window, with the row count.
SELECT id, ("timestamp" // 15000 + 1) * 15000 AS window_end,
       sum(temperature) / count(*) AS avg_temperature, count(*) AS rows
FROM sensor_readings WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY id, window_end
