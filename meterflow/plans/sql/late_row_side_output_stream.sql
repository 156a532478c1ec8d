-- Usable readings whose 60 s window ended 5 s or more before the highest event time of all earlier delivery hours.
WITH kept AS (
    SELECT *, date_trunc('hour', received_at) AS delivery_hour FROM meter_readings
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), hours AS (
    SELECT delivery_hour, max(max("timestamp")) OVER (ORDER BY delivery_hour NULLS FIRST
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM kept GROUP BY delivery_hour
)
SELECT device_id, name, tag, value, "timestamp", received_at, seq, ("timestamp" // 60000 + 1) * 60000 AS window_end
FROM kept JOIN hours ON kept.delivery_hour IS NOT DISTINCT FROM hours.delivery_hour
WHERE ("timestamp" // 60000 + 1) * 60000 <= hi - 5000
