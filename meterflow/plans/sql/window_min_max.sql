-- Lowest and highest temperature per sensor and 5 s window.
SELECT id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       ("timestamp" // 5000 + 1) * 5000 AS window_end
FROM sensor_readings WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY id, window_end
