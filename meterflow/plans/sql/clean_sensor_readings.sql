-- Usable temperature readings with their event time.
SELECT id, "timestamp", make_timestamp("timestamp" * 1000) AS event_time, temperature, seq
FROM sensor_readings
WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
