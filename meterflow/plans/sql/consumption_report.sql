-- Consumption of counters per measurement, with subtotals per device and day; copies of a delivery count once.
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, name, tag, value, "timestamp" ORDER BY seq) AS copy
    FROM meter_readings
), counters AS (
    SELECT *, upper(regexp_replace(name, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS measurement
    FROM copies WHERE copy = 1 AND "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), steps AS (
    SELECT measurement, device_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, value,
           lag(value) OVER (PARTITION BY device_id, measurement ORDER BY "timestamp", seq) AS previous
    FROM counters WHERE measurement LIKE '%TOTAL'
)
SELECT measurement, device_id, day, count(*) AS readings,
       sum(CASE WHEN previous IS NULL THEN 0 WHEN value >= previous THEN value - previous ELSE value END) AS consumption
FROM steps
GROUP BY GROUPING SETS ((measurement), (measurement, day), (measurement, device_id), (measurement, device_id, day))
