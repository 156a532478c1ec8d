"""How many meters are silent at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.ordered import ordered_scan, time_bucket

HOUR_MS = 3_600_000


def silences(readings: DataFrame, key: str = "tag", gap_ms: int = 60_000, ts: str = "timestamp") -> DataFrame:
    """Stretches without a reading: ``key``, ``start`` (``gap_ms`` after the last reading) and ``end`` (the next one), exclusive."""
    scanned = ordered_scan(readings.select(key, ts), (key,), (ts,), values=[ts])
    quiet = scanned.filter(F.col(ts) - F.col(f"prev_{ts}") > gap_ms)
    return quiet.select(key, (F.col(f"prev_{ts}") + gap_ms).alias("start"), F.col(ts).alias("end"))


def silent_per_hour(stretches: DataFrame, key: str = "tag") -> DataFrame:
    """Per UTC clock hour with a silent key: how many are silent in it, the most at one moment, and the first such moment.

    ``stretches`` has ``key``, ``start`` and ``end`` in epoch milliseconds; those
    of one key don't overlap.  A stretch counts where it starts and where it
    ends, never once per hour, so a long silence costs no more than a short
    one.  Sums over all hours have one row per hour; moments are ordered
    within their hour.
    """
    def hour(at: Column | str) -> Column:
        return F.floor(F.col(at) / HOUR_MS) if isinstance(at, str) else F.floor(at / HOUR_MS)

    # Hours of a stretch that no earlier one of the same key has: a key counts once per hour.
    x = stretches.withColumn("last", hour(F.col("end") - 1))
    x = ordered_scan(x, (key,), ("start",), values=["last"])
    first = F.greatest(hour("start"), F.coalesce(F.col("prev_last") + 1, hour("start")))
    hours = x.select(first.alias("first"), "last").filter(F.col("first") <= F.col("last"))
    changes = [("first", 1, 0), ("last", -1, 1)]
    keys = hours.select(F.explode(F.array(*[F.struct((F.col(c) + later).alias("hour"), F.lit(n).alias("keys")) for c, n, later in changes])).alias("x"))
    keys = keys.groupBy("x.hour").agg(F.sum("x.keys").alias("keys"))

    moments = stretches.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")),
                                                 F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("x"))
    moments = moments.groupBy("x.at").agg(F.sum("x.n").alias("n")).withColumn("hour", time_bucket("at", HOUR_MS))
    change = moments.groupBy("hour").agg(F.sum("n").alias("n"))

    # One row per hour from the first to the last change, with what was silent before it.
    timeline = Window.orderBy("hour")
    known = change.join(keys, "hour", "full").select("hour", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("keys", F.lit(0)).alias("keys"))
    known = (known.withColumn("silent_tags", F.sum("keys").over(timeline))
             .withColumn("before", F.sum("n").over(timeline) - F.col("n"))
             .withColumn("next", F.coalesce(F.lead("hour").over(timeline), F.col("hour") + 1)))
    first_moment = F.when(F.col("each") == F.col("hour"), F.col("before")).otherwise(F.col("before") + F.col("n"))
    hours = (known.withColumn("each", F.explode(F.sequence("hour", F.col("next") - 1)))
             .select(F.col("each").alias("hour"), "silent_tags", first_moment.alias("before")).filter("silent_tags > 0"))

    so_far = Window.partitionBy("hour").orderBy("at")
    inside = hours.select("hour", (F.col("hour") * HOUR_MS).alias("at"), F.col("before").alias("n"))
    inside = inside.unionByName(moments.select("hour", "at", "n")).groupBy("hour", "at").agg(F.sum("n").alias("n"))
    inside = inside.withColumn("silent", F.sum("n").over(so_far)).groupBy("hour").agg(
        F.max("silent").alias("most_at_once"), F.max_by("at", F.struct("silent", -F.col("at"))).alias("moment"))
    return hours.join(inside, "hour").select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), "silent_tags", "most_at_once", "moment")
