"""Tumbling event-time window aggregates, for batches and streams alike.

Every function expects an ``event_time`` timestamp column (see
``cleaning.clean_readings``); on a stream, put a watermark on it first
(``cleaning.with_event_time(..., delay=...)``) and write in ``append`` mode so
each window is emitted once, when it closes.  Windows are epoch-aligned and
half-open.  All aggregates are built-in and combine map-side, so a hot key's
window is reduced per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import utc_hour_start, window_end_ms


def _grouped(df: DataFrame, keys: Sequence[str], size: str, time_col: str = "event_time"):
    return df.groupBy(*keys, F.window(time_col, size).alias("window"))


def window_min(df: DataFrame, keys: Sequence[str] = ("id",), value: str = "temperature", size: str = "15 seconds",
               out: str = "min_temperature") -> DataFrame:
    """Lowest value per key and window, stamped with the window end (epoch ms)."""
    return _grouped(df, keys, size).agg(F.min(value).alias(out)).select(
        *keys, window_end_ms().alias("window_end"), out)


def window_avg(df: DataFrame, keys: Sequence[str] = ("id",), value: str = "temperature", size: str = "15 seconds",
               out: str = "avg_temperature") -> DataFrame:
    """Mean per key and window from a mergeable sum and count, and the count."""
    g = _grouped(df, keys, size).agg(F.sum(value).alias("_sum"), F.count(value).alias("rows"))
    return g.select(*keys, window_end_ms().alias("window_end"), (F.col("_sum") / F.col("rows")).alias(out), "rows")


def window_min_max(df: DataFrame, keys: Sequence[str] = ("id",), value: str = "temperature",
                   size: str = "5 seconds", low: str = "min_temperature", high: str = "max_temperature") -> DataFrame:
    """Lowest and highest value per key and window, with the window end."""
    g = _grouped(df, keys, size).agg(F.min(value).alias(low), F.max(value).alias(high))
    return g.select(*keys, low, high, window_end_ms().alias("window_end"))


def counter_snapshot(df: DataFrame, keys: Sequence[str] = ("name",), value: str = "value", size: str = "60 seconds",
                     label: str = "CUMULATIVE") -> DataFrame:
    """Per key and window: the lowest reading, a constant label, the window end and the row count.

    Despite the label nothing accumulates: the snapshot is the window minimum.
    """
    g = _grouped(df, keys, size).agg(F.min(value).alias("value"), F.count(F.lit(1)).alias("rows"))
    return g.select(*keys, F.lit(label).alias("label"), "value", window_end_ms().alias("window_end"), "rows")


def window_delta(df: DataFrame, keys: Sequence[str] = ("tag",), value: str = "value", size: str = "60 seconds",
                 order: Sequence[str] = ("timestamp", "seq")) -> DataFrame:
    """Last minus first reading per key and window, in ``order``.

    A one-row window gives 0, negative deltas are kept, and the change between
    windows is not counted.
    """
    o = F.struct(*order)
    g = _grouped(df, keys, size).agg((F.max_by(value, o) - F.min_by(value, o)).alias("delta"))
    return g.select(*keys, window_end_ms().alias("window_end"), "delta")


def cumulative_window_delta(deltas: DataFrame, keys: Sequence[str] = ("tag",), opening: float = 10000.0) -> DataFrame:
    """The opening balance plus the running sum of a key's window deltas.

    The input has one row per key and window, so a key holds at most
    ``time span / window size`` rows however many readings it had.
    """
    w = Window.partitionBy(*keys).orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.withColumn("cumulative", F.lit(opening) + F.sum("delta").over(w))


def window_percentiles(df: DataFrame, keys: Sequence[str] = ("id",), value: str = "temperature",
                       size: str = "1 hour", accuracy: int = 1000) -> DataFrame:
    """Exact row count and approximate median and 95th percentile per key and window.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error
    is at most ``n / accuracy``; each result is one of the window's values.
    """
    q = F.percentile_approx(value, [0.5, 0.95], accuracy)
    g = _grouped(df, keys, size).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select(*keys, window_end_ms().alias("window_end"), "rows",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def distinct_per_hour(df: DataFrame, column: str = "tag", lg_k: int = 14, ts: str = "timestamp",
                      out: str = "tags") -> DataFrame:
    """HyperLogLog estimate of distinct values of ``column`` per UTC clock hour of ``ts`` (epoch ms).

    One DataSketches HLL sketch per hour with ``2^lg_k`` buckets (standard
    error about 0.8% at the default), merged across partitions.
    """
    hour = utc_hour_start(ts).alias("hour_start")
    sketch = F.hll_sketch_agg(column, lg_k)
    return df.groupBy(hour).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))
