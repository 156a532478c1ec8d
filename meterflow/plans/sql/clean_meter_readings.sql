-- Usable tagged readings with their event time.
SELECT device_id, name, tag, value, "timestamp", make_timestamp("timestamp" * 1000) AS event_time, seq
FROM meter_readings
WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
