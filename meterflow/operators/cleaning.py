"""Event time, usable rows and repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import event_time, is_usable, utc_day


def with_event_time(df: DataFrame, ts: str = "timestamp", out: str = "event_time",
                    delay: str | None = None) -> DataFrame:
    """Attach the epoch-millisecond time as a UTC timestamp column.

    With ``delay`` (for example ``"5 seconds"``) the column also carries a
    watermark, so stream windows close once the data has moved that far past
    them and late rows for closed windows are dropped.
    """
    df = df.withColumn(out, event_time(ts))
    return df.withWatermark(out, delay) if delay else df


def select_measure(df: DataFrame, keys: Sequence[str] = ("id",), value: str = "temperature",
                   ts: str = "timestamp", out: str = "value") -> DataFrame:
    """Narrow a reading to its keys, its time and one measure named ``out``.

    A projection only; Parquet scans below it read just these columns.
    """
    return df.select(*keys, ts, F.col(value).alias(out))


def clean_readings(df: DataFrame, value: str = "value", ts: str = "timestamp",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a time and a usable value, and attach ``event_time``.

    Nothing else is dropped: repeated deliveries and odd keys stay.  The filter
    is a plain predicate, so Parquet scans receive it as a pushed filter.
    """
    kept = df.filter(is_usable(value, ts))
    cols = list(columns) if columns else kept.columns
    cols = cols[:]
    at = cols.index(ts) + 1 if ts in cols else len(cols)
    cols.insert(at, "event_time")
    return kept.withColumn("event_time", event_time(ts)).select(*cols)


def dedupe_readings(df: DataFrame, same: Sequence[str] = ("device_id", "name", "tag", "value", "timestamp"),
                    keep_by: str = "seq") -> DataFrame:
    """One row per set of repeated deliveries, the one with the lowest ``keep_by``.

    Rows are copies when all ``same`` columns are equal, null equal to null and
    NaN equal to NaN (grouping compares them so).  Every other column, and
    every floating-point key (whose grouping value Spark normalises), is taken
    from the kept row with ``min_by``; those buffers are fixed-width, so the
    aggregate is a hash aggregate that combines map-side, and a huge set of
    copies is reduced before the shuffle.  Rows are first dealt out evenly, as
    hardly any are copies and the combining task holds all others at once,
    however large the files are.
    """
    types = dict(df.dtypes)
    keys = [c for c in same if types[c] not in ("double", "float")]
    groups = [F.col(c) if c in keys else F.col(c).alias(f"_group_{c}") for c in same]
    aggs = [F.min(keep_by).alias(keep_by)]
    aggs += [F.min_by(c, F.col(keep_by)).alias(c) for c in df.columns if c not in keys and c != keep_by]
    return df.hint("rebalance", keep_by).groupBy(*groups).agg(*aggs).select(*df.columns)


def land_readings(df: DataFrame) -> DataFrame:
    """Copies removed, unusable rows dropped and the UTC event ``day`` attached."""
    kept = dedupe_readings(df).filter(is_usable("value", "timestamp"))
    return kept.withColumn("day", utc_day("timestamp"))
