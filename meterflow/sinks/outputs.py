"""Sinks for batch DataFrames and for the micro-batches of a stream.

``foreachBatch`` gives at-least-once delivery: after a failure Spark may run
a micro-batch again with the same id and the same rows.  The sinks here are
written so that a replay is harmless: each batch counts once, by its id,
whatever interrupted attempts left behind.
"""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

# Sinks run on the executors; send them by value so that the Python workers
# need only PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Column types whose values Arrow gives to Python as a pickled row would.
PLAIN_TYPES = (BooleanType, DoubleType, IntegerType, LongType, StringType)
# Processes that print at once don't break up each other's text of up to so many bytes.
UNBROKEN_BYTES = 4096


class RowSink:
    """A callback sink: ``open`` once per partition, ``process`` per row, ``close`` at the end.

    Subclass it and override the hooks.  The object is pickled to the
    executors, so keep connections and handles out of ``__init__`` and create
    them in ``open``.  ``open`` may return False to skip a partition that was
    already delivered for this epoch.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


def _values(column: pa.Array) -> list:
    """The values of a column of ``PLAIN_TYPES``; NumPy is quicker, but has no null numbers."""
    if column.null_count and not pa.types.is_string(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _each_partition(df: DataFrame, run: Callable[[Iterator[tuple]], None]) -> None:
    """Call ``run`` on the executors with the rows of each partition.

    Plain columns go to Python as Arrow batches, several times faster than
    the pickled rows that carry all other types.
    """
    if not df.columns or not all(isinstance(f.dataType, PLAIN_TYPES) for f in df.schema):
        df.foreachPartition(run)
        return

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run(row for batch in batches for row in zip(*map(_values, batch.columns)))
        return iter(())

    df.mapInArrow(each, "nothing boolean").write.format("noop").mode("overwrite").save()


def deliver_rows(df: DataFrame, sink: RowSink, epoch_id: int = 0) -> None:
    """Hand every row of a batch DataFrame to ``sink``, partition by partition.

    Runs on the executors; nothing is collected to the driver.  On a stream, use ``writeStream.foreach(sink)`` directly or
    call this from ``foreachBatch`` with the batch id as ``epoch_id``.
    """

    names = df.columns

    def run(rows):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        if not sink.open(pid, epoch_id):
            return
        error = None
        try:
            for values in rows:
                row = tuple.__new__(Row, values)  # as Row(*values), in half the time
                row.__fields__ = names
                sink.process(row)
        except BaseException as e:
            error = e
            raise
        finally:
            sink.close(error)

    _each_partition(df, run)


def console(df: DataFrame) -> None:
    """Print every row of a batch DataFrame on the standard output of the executors that hold them."""
    line = f"Row({', '.join(c.replace('%', '%%') + '=%r' for c in df.columns)})\n"

    def run(rows):
        while text := "".join(map(line.__mod__, islice(rows, 1000))):
            _print_lines(text)

    _each_partition(df, run)


def _print_lines(text: str) -> None:
    """Print as many whole lines at once as stay unbroken, at least one."""
    most = UNBROKEN_BYTES if text.isascii() else UNBROKEN_BYTES // 4
    start = 0
    while start < len(text):
        end = text.rfind("\n", start, start + most) + 1 or text.index("\n", start) + 1
        print(text[start:end], end="", flush=True)
        start = end


def committed_batches(spark: SparkSession, path: str, batch_id: int | None = None) -> dict[int, str]:
    """Folders of finished micro-batches under ``path`` by batch id; only that of ``batch_id`` if given."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batch = "*" if batch_id is None else int(batch_id)
    found = {}
    for status in fs.globStatus(hadoop_path(root, f"batch_id={batch}/attempt=*/_SUCCESS")) or []:
        folder = status.getPath().getParent()
        found.setdefault(int(folder.getParent().getName().split("=", 1)[1]), folder.toString())
    return found


def write_batch_once(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", **options) -> str:
    """Write a micro-batch under ``path`` unless it was written before; returns its folder.

    Every attempt has a folder of its own, ``batch_id=<id>/attempt=<random>``,
    and counts once Spark's writer has marked it as finished.  A replay of a
    finished batch writes nothing, and what an interrupted attempt left behind
    is never read (see ``read_batches``).
    """
    done = committed_batches(df.sparkSession, path, batch_id)
    if done:
        return done[batch_id]
    df.write.format(fmt).options(**options).save(target := f"{path.rstrip('/')}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}")
    return target


def read_batches(spark: SparkSession, path: str, after: int = -1) -> DataFrame | None:
    """All finished micro-batches under ``path`` with their ``batch_id``; None if there is none after ``after``."""
    folders = [f for i, f in committed_batches(spark, path).items() if i > after]
    return spark.read.option("basePath", path).parquet(*folders).drop("attempt") if folders else None


def deliver_once(df: DataFrame, sink: RowSink, done: str, batch_id: int) -> None:
    """Hand a micro-batch to ``sink`` unless that is noted under ``done``, and note it there afterwards.

    A delivery that breaks off is repeated with the same epoch and partition
    numbers, by which ``RowSink.open`` can skip partitions it has finished.
    """
    if not committed_batches(df.sparkSession, done, batch_id):
        deliver_rows(df, sink, batch_id)
        write_batch_once(df.sparkSession.range(1), done, batch_id)


def write_snapshot(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new snapshot of the table at ``target`` and return its folder.

    Each run adds ``<target>/snapshot=<epoch ms>-<id>`` and never overwrites
    or removes anything; ``read_snapshot`` reads the newest committed one.  A
    rerun on the same input therefore leaves the same table, and a failed run
    leaves the previous snapshot in place.
    """
    path = f"{target.rstrip('/')}/snapshot={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed snapshot written by ``write_snapshot`` under ``target``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(root)
                   if st.getPath().getName().startswith("snapshot=")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    if not names:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{names[-1]}")


def write_lines(df: DataFrame, path: str, line: str = "line", max_records_per_file: int | None = None) -> None:
    """Write one text line per row (UTF-8) into ``path``, adding files to it.

    ``max_records_per_file`` rolls over to a new file after that many lines,
    standing in for a size-based rolling policy.
    """
    w = df.select(line).write.mode("append")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.text(path)


class KeyedLog:
    """A table kept as an append-only log of rows tagged with the batch that wrote them.

    ``append`` adds a micro-batch's rows under ``batch_id=<id>``; ``view``
    keeps, for every key, the row of the highest batch id.  Upserts are thus
    merged on read, and a replayed batch finds itself written and adds
    nothing.  The view is one aggregate per key, which
    Spark combines map-side.
    """

    def __init__(self, path: str, keys: Sequence[str], schema=None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, self.path, batch_id)

    def _compacted(self) -> str:
        return f"{self.path}.compacted"

    def _log(self, spark: SparkSession) -> DataFrame | None:
        """The rows to resolve: the newest compaction plus the batches written after it."""
        jvm = spark.sparkContext._jvm
        fs_path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        comp_root = fs_path(self._compacted())
        fs = comp_root.getFileSystem(conf)
        through, base = -1, None
        if fs.exists(comp_root):
            done = sorted((int(st.getPath().getName().split("=", 1)[1]), st.getPath().toString())
                          for st in fs.listStatus(comp_root)
                          if st.getPath().getName().startswith("through=")
                          and fs.exists(fs_path(st.getPath(), "_SUCCESS")))
            if done:
                through, snap = done[-1]
                base = spark.read.parquet(snap)
        newer = read_batches(spark, self.path, after=through)
        if base is None or newer is None:
            return base if newer is None else newer
        return base.unionByName(newer.select(*base.columns))

    def view(self, spark: SparkSession, columns: Sequence[str] | None = None) -> DataFrame:
        """One row per key: the row of the highest batch id.

        Reads the newest compaction (see ``compact``) and only the batches
        written after it.  A log that nothing was written to yet reads as
        empty when the log was given a ``schema``.
        """
        log = self._log(spark)
        if log is None:
            if self.schema is None:
                raise FileNotFoundError(f"nothing written to {self.path} yet")
            log = spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0).cast("long"))
        cols = list(columns) if columns else [c for c in log.columns if c != "batch_id"]
        rest = [c for c in cols if c not in self.keys]
        latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("batch_id")).alias("_row")
        out = log.groupBy(*self.keys).agg(latest)
        return out.select(*[F.col(k) for k in self.keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)

    def compact(self, spark: SparkSession) -> str:
        """Write the current view, with its batch ids, as ``<path>.compacted/through=<last batch id>``.

        Later views start from it and read only newer batches.  Nothing is
        removed; the batch folders stay as the history of the log.
        """
        log = self._log(spark)
        if log is None:
            raise FileNotFoundError(f"nothing written to {self.path} yet")
        through = log.agg(F.max("batch_id")).first()[0]
        rest = [c for c in log.columns if c not in self.keys]
        latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("batch_id")).alias("_row")
        current = log.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
        target = f"{self._compacted()}/through={int(through)}"
        current.write.mode("errorifexists").parquet(target)
        return target
