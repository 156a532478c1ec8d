-- Consumption per tag and UTC clock hour; each increment is spread evenly over the time since the previous reading.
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
