"""Running totals on a stream with the state kept in a small table per micro-batch.

``transformWithStateInPandas`` hands all of a key's rows in a micro-batch to
one Python task, which is a hot task when one measurement name carries a third
of the feed.  Here each micro-batch is totalized with the segmented ordered
scan of ``operators.ordered`` instead, so a hot key is spread over many tasks.
The carried state (per key: carry, previous reading, count, last delivery) is
one row per key, written as ``<state>/batch_id=<n>`` after batch ``n`` and read
back as the latest version before the next batch.  It joins the batch as one
seed row per key that sorts before every reading.

Batch ``n`` reads only state written by batches before ``n`` and writes each
output once per batch id, so a replayed micro-batch reproduces the same rows
and finds them already written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from meterflow.functions import is_usable
from meterflow.operators.ordered import DEFAULT_SEGMENT_ROWS, ordered_scan
from meterflow.operators.totals import _drop_step
from meterflow.sinks.outputs import committed_batches

_SEED = "_seed_carry"
_EARLIEST = dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc)
_EARLIEST_SEQ = -(2 ** 63)


def state_schema(keys_schema: StructType) -> StructType:
    return StructType(list(keys_schema.fields) + [
        StructField("carry", DoubleType()), StructField("previous_value", DoubleType()),
        StructField("total", DoubleType()), StructField("readings", LongType()),
        StructField("last_received_at", TimestampType())])


def read_state(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """The latest committed state version older than batch ``before`` (any, when None); None if there is none.

    Micro-batch ids follow each other, so the version of batch ``before - 1``
    is tried first; all folders are listed only when it is missing.
    """
    found = committed_batches(spark, path, before - 1) if before else {}
    found = found or {i: f for i, f in committed_batches(spark, path).items() if before is None or i < before}
    return spark.read.schema(schema).parquet(found[max(found)]) if found else None


def totalize_batch(batch: DataFrame, state: DataFrame | None, keys: Sequence[str] = ("name",), rule: str = "add_reading",
                   order: Sequence[str] = ("received_at", "seq"), value: str = "value",
                   segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Totals for one micro-batch, continuing from ``state``.

    Returns the usable rows of the batch with ``value`` replaced by the total
    and two more columns: ``reading`` (the raw value) and ``running`` (the
    carried part of the total).  ``order`` must start with a time column
    (delivery or event time) and end with ``seq``.
    """
    rows = batch.filter(is_usable(value, "timestamp")).withColumn(_SEED, F.lit(None).cast("double"))
    first, last = order[0], order[-1]
    both = rows
    if state is not None:
        seeds = state.select(*keys, F.col("previous_value").alias(value), F.col("carry").alias(_SEED))
        earliest = F.lit(_EARLIEST if dict(rows.dtypes)[first] == "timestamp" else _EARLIEST_SEQ)
        seeds = seeds.withColumn(first, earliest.cast(rows.schema[first].dataType))
        seeds = seeds.withColumn(last, F.lit(_EARLIEST_SEQ).cast("long"))
        both = rows.unionByName(seeds, allowMissingColumns=True)
    base = _drop_step(rule, value)

    def step(cur, prev, has_prev):
        return F.when(cur[_SEED].isNotNull(), cur[_SEED]).otherwise(base(cur, prev, has_prev))

    scanned = ordered_scan(both, keys, order, values=[value, _SEED], step=step, segment_rows=segment_rows)
    out = scanned.filter(F.col(_SEED).isNull())
    return out.select(*batch.columns, F.col(value).alias("reading"), "running").withColumn(
        value, F.col("reading") + F.col("running"))


def next_state(totals: DataFrame, state: DataFrame | None, keys: Sequence[str] = ("name",),
               order: Sequence[str] = ("received_at", "seq"), value: str = "value") -> DataFrame:
    """The state after a micro-batch: the batch's last row per key merged over the old state.

    One aggregate per key (combined map-side) and a join of two tables with
    one row per key.
    """
    o = F.struct(*order)
    latest = totals.groupBy(*keys).agg(
        F.max_by(F.struct(F.col("running").alias("carry"), F.col("reading").alias("previous_value"),
                          F.col(value).alias("total"), F.col("received_at").alias("last_received_at")), o).alias("s"),
        F.count(F.lit(1)).alias("n"))
    if state is None:
        return latest.select(*keys, "s.carry", "s.previous_value", "s.total", F.col("n").cast("long").alias("readings"),
                             "s.last_received_at")
    old = state.select(*[F.col(k).alias(f"_old_{k}") for k in keys], "carry", "previous_value", "total",
                       "readings", "last_received_at")
    cond = None
    for k in keys:
        c = latest[k].eqNullSafe(old[f"_old_{k}"])
        cond = c if cond is None else cond & c
    merged = latest.join(old, cond, "full_outer")
    return merged.select(
        *[F.coalesce(F.col(k), F.col(f"_old_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("s.carry"), F.col("carry")).alias("carry"),
        F.coalesce(F.col("s.previous_value"), F.col("previous_value")).alias("previous_value"),
        F.coalesce(F.col("s.total"), F.col("total")).alias("total"),
        (F.coalesce(F.col("readings"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("readings"),
        F.coalesce(F.col("s.last_received_at"), F.col("last_received_at")).alias("last_received_at"))
