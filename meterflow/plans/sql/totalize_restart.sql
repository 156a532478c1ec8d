-- Running total per name where a drop adds only the new reading.
WITH kept AS (
    SELECT * FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), prev AS (
    SELECT *, lag(value) OVER (PARTITION BY name ORDER BY "timestamp", seq) AS p
    FROM kept
)
SELECT device_id, name, tag,
       sum(CASE WHEN p IS NULL THEN value WHEN value >= p THEN value - p ELSE value END)
           OVER (PARTITION BY name ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       "timestamp", seq
FROM prev
