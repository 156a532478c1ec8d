-- Usable readings whose 15 s window had closed (window end at or below the highest event time
-- delivered before them, minus 5 s) when they arrived; sensors keyed by id, meters by tag.
WITH sensors AS (
    SELECT 'sensor_readings' AS source, id AS key, seq, "timestamp", received_at, temperature AS value,
           max("timestamp") OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM sensor_readings
    WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
), meters AS (
    SELECT 'meter_readings' AS source, tag AS key, seq, "timestamp", received_at, value,
           max("timestamp") OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM meter_readings
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), both_feeds AS (
    SELECT * FROM sensors UNION ALL SELECT * FROM meters
)
SELECT source, key, seq, "timestamp", received_at, value,
       ("timestamp" // 15000 + 1) * 15000 AS window_end, hi - 5000 AS watermark
FROM both_feeds
WHERE ("timestamp" // 15000 + 1) * 15000 <= hi - 5000
