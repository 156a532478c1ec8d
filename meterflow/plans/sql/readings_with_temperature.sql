-- Each usable meter reading with the latest temperature of sensor_1 at or before its time.
WITH outdoor AS (
    SELECT "timestamp" AS measured_at, arg_max(temperature, seq) AS temperature
    FROM sensor_readings
    WHERE id = 'sensor_1' AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
    GROUP BY "timestamp"
)
SELECT m.seq, m.tag, m."timestamp", m.value, o.temperature, o.measured_at
FROM meter_readings m ASOF LEFT JOIN outdoor o ON m."timestamp" >= o.measured_at
WHERE m."timestamp" IS NOT NULL AND m.value IS NOT NULL AND NOT isnan(m.value)
