"""Small helpers that build reading tables for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from meterflow import schemas

BASE_MS = 1704067200000  # 2024-01-01 00:00:00 UTC


def ms(seconds: float) -> int:
    return BASE_MS + int(round(seconds * 1000))


def received(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def meters(spark, rows):
    """rows: (device_id, name, tag, value, timestamp, received_at, seq)."""
    return spark.createDataFrame(rows, schemas.METER_READINGS)


def counters(spark, rows):
    return spark.createDataFrame(rows, schemas.COUNTER_READINGS)


def sensors(spark, rows):
    return spark.createDataFrame(rows, schemas.SENSOR_READINGS)


def write_parts(folder: str, table: str, parts, schema) -> None:
    """Write each list of rows as ``<table>-NNN.parquet`` with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in schema.fields])
    existing = len([n for n in os.listdir(folder) if n.startswith(table)])
    for i, rows in enumerate(parts):
        cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        arrays = [pa.array(list(c), type=t) for c, t in zip(cols, arrow_schema.types)]
        path = os.path.join(folder, f"{table}-{existing + i:03d}.parquet")
        pq.write_table(pa.Table.from_arrays(arrays, schema=arrow_schema), path)
        stamp = 1_700_000_000 + (existing + i) * 10
        os.utime(path, (stamp, stamp))


def _arrow_type(name: str):
    return {
        "string": pa.string(),
        "double": pa.float64(),
        "bigint": pa.int64(),
        "timestamp": pa.timestamp("us", tz="UTC"),
    }[name]
