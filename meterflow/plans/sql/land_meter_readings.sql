-- Deduplicated, usable readings with their UTC event day.
SELECT device_id, name, tag, value, "timestamp", received_at, seq,
       CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, name, tag, value, "timestamp" ORDER BY seq) AS rn
    FROM meter_readings
)
WHERE rn = 1 AND "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
