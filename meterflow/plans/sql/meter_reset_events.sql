-- Readings lower than the previous reading of the same tag.
WITH prev AS (
    SELECT tag, seq, "timestamp", value,
           lag(value) OVER (PARTITION BY tag ORDER BY "timestamp", seq) AS previous_value
    FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
)
SELECT tag, seq, "timestamp", previous_value, value FROM prev WHERE value < previous_value
