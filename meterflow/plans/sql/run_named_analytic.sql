-- The running total (a drop adds the reading again) over readings named exactly FLOW_TOTAL, relabelled FLOW_TOTAL_CUM.
WITH kept AS (
    SELECT * FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND name = 'FLOW_TOTAL'
), prev AS (
    SELECT *, coalesce(lag(value) OVER (ORDER BY "timestamp", seq), 0) AS p
    FROM kept
)
SELECT device_id, 'FLOW_TOTAL_CUM' AS name, tag,
       sum(value - p + CASE WHEN value < p THEN value ELSE 0 END)
           OVER (ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       "timestamp", seq
FROM prev
