-- Lowest temperature per sensor and 15 s window.
SELECT id, ("timestamp" // 15000 + 1) * 15000 AS window_end, min(temperature) AS min_temperature
FROM sensor_readings WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY id, window_end
