-- Last minus first reading per tag and 60 s window, and 10000 plus their running sum.
WITH deltas AS (
    SELECT tag, ("timestamp" // 60000 + 1) * 60000 AS window_end,
           arg_max(value, struct_pack(t := "timestamp", s := seq))
             - arg_min(value, struct_pack(t := "timestamp", s := seq)) AS delta
    FROM meter_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY tag, window_end
)
SELECT tag, window_end, delta,
       10000 + sum(delta) OVER (PARTITION BY tag ORDER BY window_end
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM deltas
