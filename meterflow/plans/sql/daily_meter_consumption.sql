-- Consumption per tag and UTC day: rises add their difference, a drop adds the new reading.
WITH prev AS (
    SELECT tag, "timestamp", value,
           lag(value) OVER (PARTITION BY tag ORDER BY "timestamp", seq) AS p
    FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
)
SELECT tag, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day,
       sum(CASE WHEN p IS NULL THEN 0 WHEN value >= p THEN value - p ELSE value END) AS consumption,
       count(*) AS readings
FROM prev
GROUP BY ALL
