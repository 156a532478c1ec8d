-- Readings at or below the highest earlier-delivered event time minus 5 s.
WITH seen AS (
    SELECT seq, tag, "timestamp", received_at,
           max("timestamp") OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM meter_readings WHERE "timestamp" IS NOT NULL
)
SELECT seq, tag, "timestamp", received_at, hi - "timestamp" AS behind_ms
FROM seen
WHERE "timestamp" <= hi - 5000
