-- Running total per name in delivery order, a drop adding the reading again (received_at, then seq).
WITH kept AS (
    SELECT * FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), prev AS (
    SELECT *, coalesce(lag(value) OVER (PARTITION BY name ORDER BY received_at, seq), 0) AS p
    FROM kept
)
SELECT seq, name,
       sum(value - p + CASE WHEN value < p THEN value ELSE 0 END)
           OVER (PARTITION BY name ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM prev
