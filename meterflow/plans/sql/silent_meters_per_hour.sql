-- Per UTC clock hour, tags silent for more than 60 s: how many, the most at one moment, and the first such moment.
WITH readings AS (
    SELECT tag, "timestamp" AS t, lag("timestamp") OVER (PARTITION BY tag ORDER BY "timestamp") AS p FROM meter_readings
    WHERE "timestamp" IS NOT NULL AND tag IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), hours AS (
    SELECT tag, h, greatest(p + 60000, h * 3600000) AS s, least(t, (h + 1) * 3600000) AS e
    FROM (SELECT *, unnest(generate_series((p + 60000) // 3600000, (t - 1) // 3600000)) AS h FROM readings WHERE t - p > 60000)
), moments AS (
    SELECT h, ms, sum(sum(n)) OVER (PARTITION BY h ORDER BY ms) AS silent
    FROM (SELECT h, s AS ms, 1 AS n FROM hours UNION ALL SELECT h, e, -1 FROM hours) GROUP BY h, ms
)
SELECT make_timestamp(h * 3600000000) AS hour_start, (SELECT count(DISTINCT tag) FROM hours WHERE hours.h = moments.h) AS silent_tags,
       max(silent) AS most_at_once, min(ms) FILTER (silent = top) AS moment
FROM (SELECT *, max(silent) OVER (PARTITION BY h) AS top FROM moments) AS moments
GROUP BY h
