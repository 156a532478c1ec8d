-- Running total per name: each reading adds v - previous, and v again after a drop.
WITH kept AS (
    SELECT * FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), prev AS (
    SELECT *, coalesce(lag(value) OVER (PARTITION BY name ORDER BY "timestamp", seq), 0) AS p
    FROM kept
)
SELECT device_id, name, tag,
       sum(value - p + CASE WHEN value < p THEN value ELSE 0 END)
           OVER (PARTITION BY name ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       "timestamp", seq
FROM prev
