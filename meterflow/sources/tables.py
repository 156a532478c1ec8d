"""Readers for stored readings and text, with the declared schemas.

Every reader takes a folder and a table name, or an explicit path, and
returns a batch DataFrame or, with ``stream=True``, a streaming one.  The
schema is always given, never inferred, so a reader costs no extra pass and a
stream keeps a fixed schema across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  stream: bool = False, options: dict | None = None) -> DataFrame:
    """Read typed records from Parquet, JSON or CSV files, as a batch or a stream.

    For a stream, ``options`` may carry ``maxFilesPerTrigger`` to cap each
    micro-batch, and ``pathGlobFilter`` to pick files out of a shared folder.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, str(value))
    return reader.load(path)


def read_table(spark: SparkSession, folder: str, name: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the raw tables kept as ``<folder>/<name>.parquet``.

    The table may be one file or a folder of part files; a stream also reads
    tables split into several ``<name>*.parquet``.
    """
    schema = schemas.TABLES[name]
    if not stream:
        return read_readings(spark, table_path(folder, name), schema)
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else None
    return read_readings(spark, f"{folder.rstrip('/')}/{name}*.parquet", schema, stream=True, options=options)


def read_meter_readings(spark: SparkSession, folder: str, stream: bool = False, **kw) -> DataFrame:
    return read_table(spark, folder, "meter_readings", stream, **kw)


def read_counter_readings(spark: SparkSession, folder: str, stream: bool = False, **kw) -> DataFrame:
    return read_table(spark, folder, "counter_readings", stream, **kw)


def read_sensor_readings(spark: SparkSession, folder: str, stream: bool = False, **kw) -> DataFrame:
    return read_table(spark, folder, "sensor_readings", stream, **kw)


def read_text_lines(spark: SparkSession, folder: str, stream: bool = False, **kw) -> DataFrame:
    return read_table(spark, folder, "text_lines", stream, **kw)


def read_reading_messages(spark: SparkSession, folder: str, stream: bool = False, **kw) -> DataFrame:
    return read_table(spark, folder, "reading_messages", stream, **kw)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as lines: ``line_id`` (file order within a file) and ``value``.

    ``line_id`` comes from ``monotonically_increasing_id`` and only orders the
    lines; it needs no shuffle.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), "value")


def read_line_stream(spark: SparkSession, path: str | None = None, max_files_per_trigger: int | None = None,
                     host: str | None = None, port: int | None = None, fmt: str = "text") -> DataFrame:
    """An unbounded stream of text lines, in a ``value`` column.

    By default from text files dropped into ``path``: a file source is
    parallel and replayable, so a restarted job resumes exactly where its
    checkpoint left off.  Other file formats (``fmt``) must keep the lines in a
    column ``value``.  With ``host`` and ``port`` it reads from a socket
    server instead, which is neither parallel nor replayable and suits only
    trying things out.
    """
    if host is not None:
        return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    reader = spark.readStream.format(fmt).schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
