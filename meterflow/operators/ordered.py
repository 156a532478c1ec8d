"""Ordered scans per key that stay balanced when one key holds most rows.

A running total, a previous-row value or a next-row value needs the rows of a
key in order.  ``Window.partitionBy(key)`` would put every row of a key into
one task, and a single meter may hold a third of a table.  Instead the rows
are cut into segments ``(key, bucket)``, where the bucket is a non-decreasing
function of the order: by default sized per key to about a million rows from
one small statistics aggregate (``adaptive_buckets``), or a fixed width of
event time or line numbers.

1. one window pass per segment gives local previous/next values and a local
   running sum;
2. a summary with one row per segment gives its first and last values and its
   sum.  When the sum does not depend on the order inside the segment (a
   count, or no sum at all) it is a map-side-combined aggregate of the input
   rows; otherwise Spark re-reads the narrow key, order and value columns and
   runs the segment window for them;
3. a window over the summary per key carries the last value of the previous
   segment, the first value of the next one and the sum of all earlier
   segments;
4. the summary is joined back on ``(key, bucket)`` with a sort-merge join.
   The row side is already hash-partitioned and sorted on those columns by
   the window, so only the summary moves.

A key that fits into one segment is finished after the first step; only the
rows of keys that were cut are summarised.

The largest task holds one segment of about the target size, whatever the
size of the key.  The summary has one row per segment, so its window per key
holds about ``key rows / segment rows`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Step = Callable[[dict, dict, Column], Column]

_K = "_scan_key"
_B = "_scan_bucket"
# True for the rows of keys that were cut into segments.
_CUT = "_scan_cut"
# Bucket of a key that was sized and left whole.
WHOLE = -1


DEFAULT_SEGMENT_ROWS = 1_000_000
# Quantile ranges into which a key above the segment size is cut at least; a power of two.
PARTS = 32


def _as_long(df: DataFrame, c: str) -> Column:
    t = dict(df.dtypes)[c]
    return F.unix_micros(F.col(c)) if t.startswith("timestamp") else F.col(c).cast("long")


def _key(df: DataFrame, keys: Sequence[str]) -> Column:
    """The key as one column that is never null; a single text stays text, which sorts much faster than a struct."""
    if len(keys) == 1 and dict(df.dtypes)[keys[0]] == "string":
        return F.coalesce(F.concat(F.lit("="), F.col(keys[0])), F.lit(""))
    return F.struct(*[F.col(k) for k in keys])


def adaptive_buckets(df: DataFrame, keys: Sequence[str], order_col: str,
                     segment_rows: int = DEFAULT_SEGMENT_ROWS, sized_by: DataFrame | None = None) -> DataFrame:
    """``df`` with the scan key and a bucket sized per key to about ``segment_rows`` rows.

    Keys are counted first, combined map-side.  Only those above
    ``segment_rows`` rows, of which there can be few, are cut: at approximate
    quantiles of ``order_col``, so that bursts, gaps and stray times don't
    matter, and evenly between two quantiles where those hold too many rows.
    The few cuts are sent to every task, so rows move only once, when they are
    spread by key and segment.

    Counting reads ``df`` once more.  If that takes long to work out, give
    ``sized_by``: rows with the same ``keys`` and ``order_col`` that are counted
    instead.
    """
    x = df.withColumn(_K, _key(df, keys)).withColumn("_pos", _as_long(df, order_col))
    counted = x if sized_by is None else sized_by.select(_key(sized_by, keys).alias(_K), _as_long(sized_by, order_col).alias("_pos"))
    hot = counted.groupBy(_K).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > segment_rows)
    quantiles = F.percentile_approx("_pos", [i / PARTS for i in range(PARTS + 1)], 1_000)
    cuts = counted.select(_K, "_pos").join(F.broadcast(hot), _K).groupBy(_K).agg(quantiles.alias("_cuts"), F.max("_n").alias("_n"))
    cuts = cuts.withColumn(_CUT, F.lit(True))
    y = x.join(F.broadcast(cuts), _K, "left").withColumn("_part", F.lit(0))
    step = PARTS // 2
    while step:  # binary search for the last cut below the row
        below = F.get("_cuts", F.col("_part") + step) < F.col("_pos")
        y = y.withColumn("_part", F.col("_part") + F.when(below, step).otherwise(0))
        step //= 2
    low, high = (F.get("_cuts", F.col("_part") + i).cast("double") for i in (0, 1))
    pieces = F.ceil(F.col("_n") / (PARTS * segment_rows)).cast("double")
    inside = F.floor((F.col("_pos") - low) / (high - low + 1) * pieces)
    piece = F.greatest(F.lit(0), F.least(pieces - 1, inside))
    # Never null, so that joins on the bucket don't work it out once more to drop nulls.
    bucket = F.coalesce((F.col("_part") * pieces + piece).cast("long"), F.lit(WHOLE).cast("long"))
    return y.withColumn(_B, bucket).drop("_pos", "_cuts", "_n", "_part").repartition(_K, _B)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None = None,
    values: Sequence[str] = (),
    step: Step | None = None,
    with_next: bool = False,
    step_uses_prev: bool = True,
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Attach previous/next values and a running sum per key, in ``order``.

    ``keys``: the scan restarts for each distinct combination; a null is a key
    of its own.  ``order``: columns that order rows within a key; rows that tie
    on all of them must be interchangeable.  ``bucket``: a non-decreasing
    function of ``order`` that cuts a key into segments; when None, segments
    are sized per key to about ``segment_rows`` rows on the first order
    column, those of ``sized_by`` if given (see ``adaptive_buckets``).

    Adds ``prev_<c>`` for every ``c`` in ``values`` and ``has_prev``; with
    ``with_next``, ``next_<c>`` and ``has_next``.  With ``step``, a function
    ``step(cur, prev, has_prev)`` of dictionaries of columns (keyed by the names
    in ``values``), adds ``running``: the sum of ``step`` over the key's rows up
    to and including this one.  Pass ``step_uses_prev=False`` when ``step``
    reads ``prev`` only on a key's first row (a count, say): the per-segment
    summary then needs no order and is a map-side-combined aggregate.
    """
    values = list(values)
    if bucket is None:
        keyed = adaptive_buckets(df, keys, order[0], segment_rows, sized_by)
    else:
        keyed = df.withColumn(_K, _key(df, keys)).withColumn(_B, bucket).withColumn(_CUT, F.lit(True))
    whole = F.col(_B) == WHOLE if bucket is None else F.lit(False)
    w = Window.partitionBy(_K, _B).orderBy(*order)

    def in_segments(x: DataFrame) -> DataFrame:
        """Rows with their number, previous values and, given a ``step``, what they add inside their segment."""
        x = x.withColumn("_rn", F.row_number().over(w))
        for c in values:
            x = x.withColumn(f"_lp_{c}", F.lag(c).over(w))
        if step is None:
            return x
        cur, prev = {c: F.col(c) for c in values}, {c: F.col(f"_lp_{c}") for c in values}
        local = step(cur, prev, F.lit(True))
        return x.withColumn("_c", F.when(F.col("_rn") > 1, local).when(whole, step(cur, prev, F.lit(False)))
                            .otherwise(F.lit(0).cast(local_type(x, local))))

    x = in_segments(keyed.drop(_CUT))
    if with_next:
        x = x.withColumn("_last_in_seg", F.lead(F.lit(1)).over(w).isNull())
        for c in values:
            x = x.withColumn(f"_ln_{c}", F.lead(c).over(w))
    if step is not None:
        x = x.withColumn("_lcum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    if step is not None and step_uses_prev:
        # The segment sum depends on the order inside the segment: summarise
        # windowed rows (Spark re-reads only the columns it needs).
        aggs = [F.sum("_c").alias("_seg")]
        for c in values:
            aggs.append(F.min_by(c, "_rn").alias(f"_f_{c}"))
            aggs.append(F.max_by(c, "_rn").alias(f"_l_{c}"))
        s = in_segments(keyed.filter(_CUT)).groupBy(_K, _B).agg(*aggs)
    else:
        # Order-free summary straight from the input rows: it combines
        # map-side, so only one row per segment and partition is shuffled.
        raw = keyed.filter(_CUT)
        o = F.struct(*order)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for c in values:
            aggs.append(F.min_by(c, o).alias(f"_f_{c}"))
            aggs.append(F.max_by(c, o).alias(f"_l_{c}"))
        if step is not None:
            nulls = {c: F.lit(None) for c in values}
            aggs.append(F.sum(step({c: F.col(c) for c in values}, nulls, F.lit(True))).alias("_all"))
        s = raw.groupBy(_K, _B).agg(*aggs)
        if step is not None:
            first_local = step({c: F.col(f"_f_{c}") for c in values}, nulls, F.lit(True))
            s = s.withColumn("_seg", F.col("_all") - first_local)

    ws = Window.partitionBy(_K).orderBy(_B)
    s = s.withColumn("_hasp", F.lag(F.lit(1)).over(ws).isNotNull())
    for c in values:
        s = s.withColumn(f"_pp_{c}", F.lag(f"_l_{c}").over(ws))
    if with_next:
        s = s.withColumn("_hasn", F.lead(F.lit(1)).over(ws).isNotNull())
        for c in values:
            s = s.withColumn(f"_nn_{c}", F.lead(f"_f_{c}").over(ws))
    keep = [_K, _B, "_hasp"] + [f"_pp_{c}" for c in values]
    if with_next:
        keep += ["_hasn"] + [f"_nn_{c}" for c in values]
    if step is not None:
        first = step({c: F.col(f"_f_{c}") for c in values}, {c: F.col(f"_pp_{c}") for c in values}, F.col("_hasp"))
        s = s.withColumn("_fc", first)
        before = F.sum(F.col("_fc") + F.col("_seg")).over(ws.rowsBetween(Window.unboundedPreceding, -1))
        s = s.withColumn("_carry", F.coalesce(before, F.lit(0)))
        keep += ["_fc", "_carry"]

    # Sort-merge join: the rows are already hash-partitioned and sorted on
    # (key, segment) by the window, so only the summary is shuffled; a
    # broadcast would have to ship one side through the driver.
    y = x.join(s.select(*keep).hint("merge"), on=[_K, _B], how="left")
    is_first = F.col("_rn") == 1
    out = [F.col(c) for c in df.columns]
    for c in values:
        out.append(F.when(is_first, F.col(f"_pp_{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}"))
    out.append(F.when(is_first, F.coalesce("_hasp", F.lit(False))).otherwise(F.lit(True)).alias("has_prev"))
    if with_next:
        is_last = F.col("_last_in_seg")
        for c in values:
            out.append(F.when(is_last, F.col(f"_nn_{c}")).otherwise(F.col(f"_ln_{c}")).alias(f"next_{c}"))
        out.append(F.when(is_last, F.coalesce("_hasn", F.lit(False))).otherwise(F.lit(True)).alias("has_next"))
    if step is not None:
        before = F.when(F.col("_hasp").isNotNull(), F.col("_carry") + F.col("_fc")).otherwise(F.lit(0))
        out.append((before + F.col("_lcum")).alias("running"))
    return y.select(*out)


def local_type(df: DataFrame, expr: Column) -> str:
    """Spark SQL type name of ``expr`` evaluated over ``df``'s schema."""
    return df.select(expr.alias("_t")).schema["_t"].dataType.simpleString()


def time_bucket(ts_ms: str, width_ms: int) -> Column:
    """Epoch-aligned bucket number of epoch milliseconds (floor division)."""
    c = F.col(ts_ms)
    return ((c - F.pmod(c, F.lit(width_ms))) / F.lit(width_ms)).cast("long")
