-- Per device: rows and counts of each defect.
WITH seen AS (
    SELECT *, max("timestamp") OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM meter_readings
), copies AS (
    SELECT device_id, sum(n - 1) AS copies
    FROM (SELECT device_id, count(*) AS n FROM meter_readings GROUP BY device_id, name, tag, value, "timestamp")
    GROUP BY device_id
)
SELECT s.device_id,
       count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(value)) AS nan_values,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps,
       count(*) FILTER (WHERE tag IS NULL) AS null_tags,
       count(*) FILTER (WHERE tag IS NOT NULL AND tag IS DISTINCT FROM s.device_id || '.' || name) AS tag_mismatches,
       coalesce(any_value(c.copies), 0) AS copies,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND "timestamp" <= hi - 5000) AS late
FROM seen s LEFT JOIN copies c ON s.device_id IS NOT DISTINCT FROM c.device_id
GROUP BY s.device_id
