-- Readings more than 25 degrees above the previous reading of the same sensor.
WITH prev AS (
    SELECT id, seq, "timestamp", temperature,
           lag(temperature) OVER (PARTITION BY id ORDER BY "timestamp", seq) AS previous_temperature
    FROM sensor_readings WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT id, seq, "timestamp", previous_temperature, temperature, temperature - previous_temperature AS rise
FROM prev
WHERE temperature - previous_temperature > 25.0
