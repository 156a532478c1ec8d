"""Joining two tables by time: each row with the latest earlier row of the other table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.ordered import DEFAULT_SEGMENT_ROWS, adaptive_buckets


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = (), ts: str = "timestamp", right_ts: str = "timestamp",
               order: Sequence[str] = (), before: bool = False, segment_rows: int = DEFAULT_SEGMENT_ROWS,
               sized_by: DataFrame | None = None) -> DataFrame:
    """``left`` with ``latest``: the latest row of ``right`` with the same ``keys`` at or before its time.

    ``latest`` is a struct of all columns of ``right``, null if there is no
    such row; ``order`` settles which of several rows at one time is the
    latest.  With ``before``, only rows before the time count.  A null key
    matches a null key.  Rows of ``left`` without a time find nothing;
    rows of ``right`` without one are never found.

    Both tables are laid in one order and cut into segments of about
    ``segment_rows`` rows, so neither a hot key nor a join without keys fills
    one task; a segment starts from the latest row of those before it.
    Segments are sized by counting the rows of both tables, or those of
    ``sized_by``, which has ``keys`` and ``right_ts``.
    """
    ks = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)] or [F.lit(0).alias("_k0")]
    names = [f"_k{i}" for i in range(len(ks))]
    tie = F.struct(F.lit(0).alias("_"), *order)
    asks = left.select(*ks, F.coalesce(F.col(ts).cast("long"), F.lit(0)).alias("_at"), F.lit(0 if before else 1).alias("_side"), F.struct(*left.columns).alias("_row"))
    tells = right.filter(F.col(right_ts).isNotNull()).select(
        *ks, F.col(right_ts).cast("long").alias("_at"), F.lit(1 if before else 0).alias("_side"), tie.alias("_tie"),
        F.struct(*right.columns).alias("_told"))
    x = adaptive_buckets(asks.unionByName(tells, allowMissingColumns=True), names, "_at", segment_rows,
                         None if sized_by is None else sized_by.select(*ks, F.col(right_ts).cast("long").alias("_at")))

    segment = ["_scan_key", "_scan_bucket"]
    so_far = Window.partitionBy(*segment).orderBy("_at", "_side", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    told_at = F.when(F.col("_told").isNotNull(), F.struct("_at", "_tie"))
    # Only keys that were cut into segments have earlier ones to start from.
    last = x.filter("_scan_cut").groupBy(*segment).agg(F.max_by("_told", told_at).alias("_last"))
    earlier = Window.partitionBy("_scan_key").orderBy("_scan_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select(*segment, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = x.withColumn("_found", F.last("_told", ignorenulls=True).over(so_far)).filter(F.col("_row").isNotNull())
    latest = F.when(F.col(f"_row.{ts}").isNotNull(), F.coalesce("_found", "_carried"))
    return found.join(last.hint("merge"), segment, "left").select("_row.*", latest.alias("latest"))
