"""Running totals, drops, consumption and idle reports per meter.

All of them are ordered scans per key (see ``ordered``): rows are cut into
segments, so no task holds a whole meter.  By default a key's segments are
sized to about a million rows from its own row count and time span; pass
``segment_ms`` for fixed segments of event time instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import is_usable, utc_day
from meterflow.operators.ordered import ordered_scan, time_bucket

DEFAULT_SEGMENT_MS = None

HOUR_MS = 3_600_000
# Hours that one step of a long gap is cut into, so that no row ever holds a whole gap.
GAP_HOURS = 1024

RULES = ("add_reading", "restart")


def _bucket(ts: str, segment_ms: int | None):
    """Fixed event-time segments when ``segment_ms`` is given, else sized per key."""
    return None if segment_ms is None else time_bucket(ts, segment_ms)


def _drop_step(rule: str, v: str):
    """The part of a reading's contribution that does not telescope.

    Summed over a key, every ``v - previous`` telescopes to the latest reading,
    so a total is ``v + running(step)``:

    * ``add_reading``: after a drop (``v < previous``, with previous 0 before
      the first reading) the reading is added once more, so a drop adds ``v``.
    * ``restart``: the first reading sets the total, a rise adds its
      difference, a drop adds the new reading alone; so a drop adds the
      previous reading back.
    """
    if rule == "add_reading":
        def step(cur, prev, has_prev):
            dropped = F.when(has_prev, cur[v] < prev[v]).otherwise(cur[v] < 0)
            return F.when(dropped, cur[v]).otherwise(F.lit(0.0))
    elif rule == "restart":
        def step(cur, prev, has_prev):
            return F.when(has_prev & (cur[v] < prev[v]), prev[v]).otherwise(F.lit(0.0))
    else:
        raise ValueError(f"unknown totalizer rule {rule!r}; use one of {RULES}")
    return step


def totalize(df: DataFrame, keys: Sequence[str] = ("name",), rule: str = "add_reading",
             order: Sequence[str] = ("timestamp", "seq"), value: str = "value", ts: str = "timestamp",
             segment_ms: int | None = DEFAULT_SEGMENT_MS) -> DataFrame:
    """Replace each reading's value with the running total of its key.

    ``rule="add_reading"``: total and previous start at 0; each reading ``v``
    adds ``v - previous`` and adds ``v`` once more when ``v < previous``.  A
    meter reset therefore loses the accumulated total (100, 110, 120, 5, 15
    gives 100, 110, 120, 10, 20).

    ``rule="restart"``: after a drop only the new reading is added, which is
    what a resetting meter needs (100, 110, 120, 5, 15 gives ..., 125, 135).

    Rows without a time or with a null or NaN value are dropped first.  All
    other columns pass through unchanged.
    """
    clean = df.filter(is_usable(value, ts))
    scanned = ordered_scan(clean, keys, order, _bucket(ts, segment_ms), values=[value],
                           step=_drop_step(rule, value))
    cols = [F.col(c) for c in df.columns if c != value]
    at = df.columns.index(value)
    cols.insert(at, (F.col(value) + F.col("running")).alias(value))
    return scanned.select(*cols)


def drops(df: DataFrame, keys: Sequence[str] = ("tag",), order: Sequence[str] = ("timestamp", "seq"),
          value: str = "value", ts: str = "timestamp", segment_ms: int | None = DEFAULT_SEGMENT_MS) -> DataFrame:
    """Readings strictly lower than the previous reading of the same key.

    These are resets, glitches and negative readings: exactly the rows where
    the two totalizer rules add different amounts.  Adds ``previous_value``.
    """
    clean = df.filter(is_usable(value, ts))
    scanned = ordered_scan(clean, keys, order, _bucket(ts, segment_ms), values=[value])
    return (scanned.filter(F.col("has_prev") & (F.col(value) < F.col(f"prev_{value}")))
            .withColumnRenamed(f"prev_{value}", f"previous_{value}").drop("has_prev"))


def rises(df: DataFrame, threshold: float, keys: Sequence[str] = ("id",), order: Sequence[str] = ("timestamp", "seq"),
          value: str = "temperature", ts: str = "timestamp", segment_ms: int | None = DEFAULT_SEGMENT_MS) -> DataFrame:
    """Readings that exceed the previous reading of the same key by more than ``threshold``.

    Adds ``previous_<value>`` and ``rise``.  Falls, and rises of exactly the
    threshold, give nothing; the first reading of a key never alerts.
    """
    clean = df.filter(is_usable(value, ts))
    scanned = ordered_scan(clean, keys, order, _bucket(ts, segment_ms), values=[value])
    rise = F.col(value) - F.col(f"prev_{value}")
    return (scanned.filter(F.col("has_prev") & (rise > F.lit(threshold)))
            .withColumn("rise", rise)
            .withColumnRenamed(f"prev_{value}", f"previous_{value}").drop("has_prev"))


def _increment(value: str) -> Column:
    """What a scanned reading adds to consumption: nothing at first, its rise, or after a drop all of it."""
    v, previous = F.col(value), F.col(f"prev_{value}")
    return F.when(~F.col("has_prev"), F.lit(0.0)).when(v >= previous, v - previous).otherwise(v)


def daily_consumption(df: DataFrame, keys: Sequence[str] = ("tag",), order: Sequence[str] = ("timestamp", "seq"),
                      value: str = "value", ts: str = "timestamp", segment_ms: int | None = DEFAULT_SEGMENT_MS) -> DataFrame:
    """Consumption per key and UTC day, counting across resets.

    Each reading's increment is 0 for the key's first reading, ``v - previous``
    on a rise and ``v`` alone after a drop; the previous reading may lie on an
    earlier day.  Returns keys, ``day``, ``consumption`` and ``readings``.  The
    per-day sums combine map-side before their shuffle.
    """
    clean = df.filter(is_usable(value, ts))
    scanned = ordered_scan(clean, keys, order, _bucket(ts, segment_ms), values=[value])
    return (scanned.withColumn("day", utc_day(ts))
            .groupBy(*keys, "day")
            .agg(F.sum(_increment(value)).alias("consumption"), F.count(F.lit(1)).alias("readings")))


def hourly_load(df: DataFrame, keys: Sequence[str] = ("tag",), order: Sequence[str] = ("timestamp", "seq"),
                value: str = "value", ts: str = "timestamp", segment_ms: int | None = DEFAULT_SEGMENT_MS) -> DataFrame:
    """Consumption per key and UTC clock hour without gaps, counting across resets.

    A reading's increment (see ``daily_consumption``) is spread evenly over the
    time since the key's previous reading, so a reporting gap is filled with
    the load that it must have had.  Returns keys, ``hour_start``,
    ``consumption`` and ``readings`` for every hour from the key's first
    reading to its last.
    """
    scanned = ordered_scan(df.filter(is_usable(value, ts)), keys, order, _bucket(ts, segment_ms), values=[value, ts])
    x = scanned.select(*keys, _increment(value).alias("_increment"), F.col(ts).alias("_to"),
                       F.coalesce(f"prev_{ts}", ts).alias("_from"))
    x = x.withColumn("_first", time_bucket("_from", HOUR_MS)).withColumn("_last", time_bucket("_to", HOUR_MS))
    x = x.withColumn("_step", F.explode(F.sequence("_first", "_last", F.lit(GAP_HOURS).cast("long"))))
    x = x.withColumn("_hour", F.explode(F.sequence("_step", F.least(F.col("_step") + GAP_HOURS - 1, "_last"))))
    start = F.col("_hour") * HOUR_MS
    inside = F.least("_to", start + HOUR_MS) - F.greatest("_from", start)
    share = F.when(F.col("_first") == F.col("_last"), F.col("_increment")).otherwise(
        F.col("_increment") * inside / (F.col("_to") - F.col("_from")))
    return (x.groupBy(*keys, F.timestamp_millis(start).alias("hour_start"))
            .agg(F.sum(share).alias("consumption"), F.count_if(F.col("_hour") == F.col("_last")).alias("readings")))


def running_counts(df: DataFrame, keys: Sequence[str] = ("name",), order: Sequence[str] = ("timestamp", "seq"),
                   value: str = "value", ts: str = "timestamp", segment_ms: int | None = DEFAULT_SEGMENT_MS) -> DataFrame:
    """Keys, ``ts``, ``count`` and ``next_<ts>`` of each reading.

    The count starts at a key's first value and each later row adds 1;
    ``next_<ts>`` is null on a key's last row.
    """
    def step(cur, prev, has_prev):
        return F.when(has_prev, F.lit(1.0)).otherwise(cur[value])

    scanned = ordered_scan(df.filter(is_usable(value, ts)), keys, order, _bucket(ts, segment_ms), values=[ts, value],
                           step=step, with_next=True, step_uses_prev=False)
    return scanned.select(*keys, ts, F.col("running").cast("double").alias("count"), f"next_{ts}")


def silent_after(gap_ms: int, ts: str = "timestamp") -> Column:
    """Whether a row of ``running_counts`` has no successor within ``gap_ms``."""
    return F.col(f"next_{ts}").isNull() | (F.col(f"next_{ts}") - F.col(ts) > F.lit(gap_ms))


def idle_reports(df: DataFrame, keys: Sequence[str] = ("name",), gap_ms: int = 60_000,
                 order: Sequence[str] = ("timestamp", "seq"), value: str = "value", ts: str = "timestamp",
                 segment_ms: int | None = DEFAULT_SEGMENT_MS) -> DataFrame:
    """A running count per key, reported whenever the key falls silent.

    The count starts at the first row's value and each later row adds 1; it is
    never reset.  After every row whose next row of the key comes more than
    ``gap_ms`` later, or which has none, one report is made: keys, ``count``
    and ``report_time`` = the row's time + ``gap_ms``.  A gap of exactly
    ``gap_ms`` reports nothing.
    """
    counts = running_counts(df, keys, order, value, ts, segment_ms).filter(silent_after(gap_ms, ts))
    return counts.select(*keys, "count", (F.col(ts) + F.lit(gap_ms)).alias("report_time"))
