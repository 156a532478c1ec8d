-- One row per set of repeated deliveries, the lowest seq.
SELECT device_id, name, tag, value, "timestamp", received_at, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, name, tag, value, "timestamp" ORDER BY seq) AS rn
    FROM meter_readings
)
WHERE rn = 1
