-- The split of each tag's hours into two parts with the least squared differences from the parts' means.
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
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY hour_start) AS i FROM whole
), splits AS (
    SELECT a.tag, a.hour_start, count(*) AS hours, avg(b.consumption) FILTER (b.i < a.i) AS before, avg(b.consumption) FILTER (b.i >= a.i) AS after,
           var_pop(b.consumption) FILTER (b.i < a.i) * (a.i - 1) + var_pop(b.consumption) FILTER (b.i >= a.i) * count(*) FILTER (b.i >= a.i) AS cost
    FROM numbered a JOIN numbered b ON a.tag IS NOT DISTINCT FROM b.tag
    WHERE a.i > 1 GROUP BY a.tag, a.hour_start, a.i
), best AS (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY round(cost, 6), hour_start) AS place FROM splits
)
SELECT tag, hour_start AS shift_hour, before, after, hours
FROM best WHERE place = 1 AND abs(before - after) > 0.1 * greatest(abs(before), abs(after))
