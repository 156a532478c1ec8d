-- Per name, the totalizer state after its last delivered reading.
WITH kept AS (
    SELECT * FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), prev AS (
    SELECT *, coalesce(lag(value) OVER (PARTITION BY name ORDER BY received_at, seq), 0) AS p
    FROM kept
), totals AS (
    SELECT name, value, received_at,
           sum(value - p + CASE WHEN value < p THEN value ELSE 0 END)
               OVER (PARTITION BY name ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total,
           count(*) OVER (PARTITION BY name) AS readings,
           row_number() OVER (PARTITION BY name ORDER BY received_at DESC, seq DESC) AS from_end
    FROM prev
)
SELECT name, total, value AS previous_value, readings, received_at AS last_received_at
FROM totals WHERE from_end = 1
