"""Data-quality views of delivered readings: late rows, defects, spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DELAY_MS = 5_000
DEFAULT_SEGMENT_US = 1_000_000


def with_highest_before(df: DataFrame, ts: str = "timestamp", delivered: str = "received_at", tiebreak: str = "seq",
                        segment_us: int = DEFAULT_SEGMENT_US) -> DataFrame:
    """``df`` with ``seen``: the highest event time among all rows delivered before this one, of every key.

    Delivery order is ``delivered``, then ``tiebreak``.  Rows without an event
    time are left out.

    The prefix maximum runs over the whole table, so it is computed in
    delivery-time segments of ``segment_us``: a running maximum inside each
    segment, and the maximum of all earlier segments from a summary with one
    row per segment, joined back.  The summary's own prefix is taken in two
    levels (within blocks of segments, then over blocks), so no task holds
    more than one segment or one block.
    """
    x = df.filter(F.col(ts).isNotNull())
    bucket = F.floor(F.unix_micros(F.col(delivered)) / F.lit(segment_us)).cast("long")
    x = x.withColumn("_seg", bucket)
    w = Window.partitionBy("_seg").orderBy(delivered, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_local", F.max(ts).over(w))
    summary = _earlier_max(x.groupBy("_seg").agg(F.max(ts).alias("_segmax")))
    # the rows are already partitioned and sorted on _seg by the window
    y = x.join(summary.hint("merge"), "_seg").withColumn("seen", F.greatest("_local", "_before"))
    return y.drop("_seg", "_local", "_before")


def late_readings(df: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, ts: str = "timestamp",
                  delivered: str = "received_at", tiebreak: str = "seq",
                  segment_us: int = DEFAULT_SEGMENT_US, window_ms: int | None = None) -> DataFrame:
    """Rows at or below the watermark of everything delivered before them.

    The watermark of a row is the highest event time delivered before it (see
    ``with_highest_before``) minus ``delay_ms``.  Adds ``behind_ms``: that
    highest earlier time minus the row's own.  Rows without a time are ignored
    and are not seen.

    With ``window_ms``, a row is late when its tumbling window of that length
    has already closed, that is when the window end is at or below the
    watermark: the rows a windowed stream job drops.  ``window_end`` and
    ``watermark`` are then added.
    """
    y = with_highest_before(df, ts, delivered, tiebreak, segment_us)
    mark = F.col("seen") - F.lit(delay_ms)
    if window_ms is None:
        late = y.filter(F.col(ts) <= mark)
    else:
        late = (y.withColumn("window_end", closing_time(ts, window_ms)).withColumn("watermark", mark)
                .filter(F.col("window_end") <= F.col("watermark")))
    return late.withColumn("behind_ms", F.col("seen") - F.col(ts)).drop("seen")


def closing_time(ts: str, window_ms: int) -> Column:
    """End of the epoch-aligned window that holds an event time, in epoch milliseconds."""
    return F.col(ts) - F.pmod(F.col(ts), F.lit(window_ms)) + F.lit(window_ms)


def highest_by_delivery_hour(df: DataFrame, earlier: DataFrame | None = None, ts: str = "timestamp",
                             delivered: str = "received_at") -> DataFrame:
    """The highest event time (``top``) of each delivery ``hour`` of ``df``, merged with ``earlier`` ones.

    An unknown delivery time counts as the first hour of all.
    """
    hour = F.coalesce(F.floor(F.unix_seconds(F.col(delivered)) / 3600), F.lit(-1 << 62)).alias("hour")
    tops = df.groupBy(hour).agg(F.max(ts).alias("top"))
    return tops if earlier is None else tops.unionByName(earlier).groupBy("hour").agg(F.max("top").alias("top"))


def late_by_delivery_hour(df: DataFrame, tops: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, window_ms: int = 60_000,
                          ts: str = "timestamp", delivered: str = "received_at") -> DataFrame:
    """``df`` with ``window_end`` and ``late``, judged as if each delivery hour came as one batch.

    A row is late when its window ended at or before the highest event time of
    all earlier delivery hours minus ``delay_ms``.  ``tops`` has these times
    (``highest_by_delivery_hour``) for the hours of ``df`` and all before them.
    The running maximum is over one row per hour.
    """
    hour = F.coalesce(F.floor(F.unix_seconds(F.col(delivered)) / 3600), F.lit(-1 << 62)).alias("_hour")
    before = F.max("top").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    tops = tops.select(F.col("hour").alias("_hour"), before.alias("_seen"))
    x = df.select("*", hour, closing_time(ts, window_ms).alias("window_end")).join(tops, "_hour")
    late = F.coalesce(F.col("window_end") <= F.col("_seen") - F.lit(delay_ms), F.lit(False))
    return x.withColumn("late", late).drop("_hour", "_seen")


def _earlier_max(summary: DataFrame, block: int = 4096) -> DataFrame:
    """``_before``: the maximum ``_segmax`` of all earlier ``_seg``, in two levels of windows."""
    s = summary.withColumn("_blk", F.floor(F.col("_seg") / F.lit(block)).cast("long"))
    inside = F.max("_segmax").over(Window.partitionBy("_blk").orderBy("_seg")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("_in_block", inside)
    blocks = s.groupBy("_blk").agg(F.max("_segmax").alias("_blkmax"))
    prior = F.max("_blkmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("_blk", prior.alias("_prior_blocks"))
    joined = s.join(blocks, "_blk")
    return joined.select("_seg", F.greatest("_in_block", "_prior_blocks").alias("_before"))


def quality_report(df: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Per device: rows and counts of each defect in its delivered readings.

    ``null_values``, ``nan_values``, ``null_timestamps``, ``null_tags``,
    ``tag_mismatches`` (tag not ``device_id.name``), ``copies`` (rows that
    ``dedupe_readings`` removes) and ``late`` (rows ``late_readings`` lists,
    with one watermark over all devices).  The three parts are aggregated
    separately, each combining map-side, and joined on the device; the joined
    tables have one row per device.
    """
    v, tag = F.col("value"), F.col("tag")
    expected = F.concat(F.col("device_id"), F.lit("."), F.col("name"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    base = df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        n(v.isNull()).alias("null_values"),
        n(v.isNotNull() & F.isnan(v)).alias("nan_values"),
        n(F.col("timestamp").isNull()).alias("null_timestamps"),
        n(tag.isNull()).alias("null_tags"),
        n(tag.isNotNull() & ~tag.eqNullSafe(expected)).alias("tag_mismatches"),
    )
    same = ["device_id", "name", "tag", "value", "timestamp"]
    copies = (df.groupBy(*same).agg((F.count(F.lit(1)) - 1).alias("_extra"))
              .groupBy("device_id").agg(F.sum("_extra").cast("long").alias("copies")))
    late = late_readings(df, delay_ms).groupBy("device_id").agg(F.count(F.lit(1)).alias("late"))
    copies = copies.withColumnRenamed("device_id", "_cd")
    late = late.withColumnRenamed("device_id", "_ld")
    out = base.join(copies, base["device_id"].eqNullSafe(copies["_cd"]), "left")
    out = out.join(late, out["device_id"].eqNullSafe(late["_ld"]), "left")
    return out.select("device_id", "rows", "null_values", "nan_values", "null_timestamps", "null_tags",
                      "tag_mismatches", F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
                      F.coalesce("late", F.lit(0)).cast("long").alias("late"))


# White space trimmed from names: space, tab, line feed, carriage return,
# form feed and vertical tab.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def canonical_name(c) -> F.Column:
    """A name without surrounding white space, upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))


def name_variants(df: DataFrame, name: str = "name") -> DataFrame:
    """Stored spellings of a name that share a canonical form with another spelling.

    Returns ``canonical``, the stored ``name`` and its ``rows``.  The window
    runs over the distinct names only, never over readings.
    """
    per_name = df.groupBy(name).agg(F.count(F.lit(1)).alias("rows")).withColumn("canonical", canonical_name(name))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (per_name.withColumn("_spellings", spellings).filter(F.col("_spellings") > 1)
            .select("canonical", name, "rows"))

