-- The line that fits each tag's hourly consumption to the hourly mean temperature of sensor_1.
WITH load AS (
WITH prev AS (
    SELECT tag, "timestamp" AS t, value,
           lag(value) OVER w AS p, coalesce(lag("timestamp") OVER w, "timestamp") AS f
    FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    WINDOW w AS (PARTITION BY tag ORDER BY "timestamp", seq)
), hours AS (
    SELECT *, CASE WHEN p IS NULL THEN 0 WHEN value >= p THEN value - p ELSE value END AS increment,
           unnest(generate_series(f // 3600000, t // 3600000)) AS h
    FROM prev
)
SELECT tag, make_timestamp(h * 3600000000) AS hour_start,
       sum(CASE WHEN f // 3600000 = t // 3600000 THEN increment
                ELSE increment * (least(t, (h + 1) * 3600000) - greatest(f, h * 3600000)) / (t - f) END) AS consumption,
       count(*) FILTER (h = t // 3600000) AS readings
FROM hours
GROUP BY tag, h
), whole AS (
    SELECT * FROM (SELECT *, min(hour_start) OVER w AS first_hour, max(hour_start) OVER w AS last_hour FROM load WINDOW w AS (PARTITION BY tag))
    WHERE readings > 0 AND hour_start > first_hour AND hour_start < last_hour
), outdoor AS (
    SELECT make_timestamp("timestamp" // 3600000 * 3600000000) AS hour_start, avg(temperature) AS temperature FROM sensor_readings
    WHERE id = 'sensor_1' AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1
)
SELECT tag, count(*) AS hours, regr_slope(consumption, temperature) AS slope, regr_intercept(consumption, temperature) AS base
FROM whole JOIN outdoor USING (hour_start)
GROUP BY tag HAVING min(temperature) < max(temperature)
