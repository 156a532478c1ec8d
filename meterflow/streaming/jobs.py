"""Checkpointed stream jobs over readings, counters, sensors, messages and text.

Every job takes a streaming DataFrame (see ``sources.read_table(...,
stream=True)``), an output folder and a checkpoint folder, and returns the
started ``StreamingQuery``.  Restarting a job with the same checkpoint folder
resumes where it stopped: the source offsets, the aggregation state and the
per-key processor state are all in the checkpoint, and every sink is written
so that a replayed micro-batch changes nothing (see ``sinks``).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from meterflow.functions import is_usable, reading_line, words
from meterflow.operators import quality, totals, windows
from meterflow.operators.cleaning import with_event_time
from meterflow.session import use_rocksdb_state
from meterflow.sinks.outputs import KeyedLog, RowSink, console, deliver_once, read_batches, write_batch_once
from meterflow.sources.messages import parse_messages, quarantined, valid_readings
from meterflow.streaming import state_table
from meterflow.streaming.processors import BalanceProcessor, IdleCountProcessor, TotalizerProcessor

DEFAULT_DELAY = "5 seconds"

# Text files roll over after so many lines, about 1 GiB.
LINES_PER_FILE = 25_000_000

# Callback sinks defined here run on the executors; send them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


STATE_PARTITIONS_CONF = "spark.meterflow.statePartitions"


class _Writer:
    """A stream writer whose ``start`` fixes the number of state partitions.

    A stateful stream keeps as many state partitions as
    ``spark.sql.shuffle.partitions`` says when it first starts, and the
    checkpoint keeps that number for good; adaptive execution does not
    coalesce them.  The jobs start with ``spark.meterflow.statePartitions``
    if set, else the cluster's default parallelism, and leave the session's
    own setting as it was.
    """

    def __init__(self, writer, spark: SparkSession):
        self._w, self._spark = writer, spark

    def __getattr__(self, name):
        attr = getattr(self._w, name)
        if not callable(attr):
            return attr

        def call(*args, **kwargs):
            out = attr(*args, **kwargs)
            return _Writer(out, self._spark) if out is self._w or type(out) is type(self._w) else out
        return call

    def start(self, *args, **kwargs):
        conf = self._spark.conf
        n = conf.get(STATE_PARTITIONS_CONF, None) or str(self._spark.sparkContext.defaultParallelism)
        old = conf.get("spark.sql.shuffle.partitions")
        conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return self._w.start(*args, **kwargs)
        finally:
            conf.set("spark.sql.shuffle.partitions", old)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return _Writer(w.trigger(**(trigger or {"availableNow": True})), df.sparkSession)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# Totals ----------------------------------------------------------------------

def totalize_stream(readings: DataFrame, keys: Sequence[str] = ("name",), rule: str = "add_reading",
                    order: Sequence[str] = ("timestamp", "seq"), value: str = "value",
                    ts: str = "timestamp") -> DataFrame:
    """Running totals on a stream, with per-key state kept between micro-batches.

    Unusable rows are dropped; late rows are kept.  Within a micro-batch a
    key's rows are taken in ``order``; across micro-batches, in arrival order.
    Adds ``reading`` (the raw value) and ``readings`` (count so far).
    """
    use_rocksdb_state(readings.sparkSession)
    clean = readings.filter(is_usable(value, ts))
    cols = clean.columns
    fields = list(clean.schema.fields) + [StructField("reading", DoubleType()), StructField("readings", LongType())]
    return clean.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=TotalizerProcessor(cols, rule, order, value),
        outputStructType=StructType(fields), outputMode="Append", timeMode="None")


class CountingSink(RowSink):
    """A callback sink that counts delivered rows into a Spark accumulator."""

    def __init__(self, accumulator):
        self.accumulator = accumulator

    def open(self, partition_id, epoch_id):
        self.n = 0
        return True

    def process(self, row):
        self.n += 1

    def close(self, error):
        if error is None:
            self.accumulator.add(self.n)


def totalize_micro_batch(batch: DataFrame, batch_id: int, out: str, keys: Sequence[str], rule: str, order: Sequence[str],
                         deliver=None, segment_rows: int = state_table.DEFAULT_SEGMENT_ROWS) -> None:
    """Totalize one micro-batch from the state left by those before it.

    The rows go to ``<out>/rows`` and the new state to ``<out>/state``, each
    written once per batch id.  ``deliver``, if given, is called as
    ``deliver(rows, batch_id)`` with the written rows before the state moves on.

    A stream runs with few partitions, which suits its state but not a large
    micro-batch; here they grow with the rows, about ``segment_rows`` in each.
    """
    spark = batch.sparkSession
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(partitions), -(-batch.count() // segment_rows))))
    try:
        _totalize_micro_batch(batch, batch_id, out, keys, rule, order, deliver, segment_rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def _totalize_micro_batch(batch: DataFrame, batch_id: int, out: str, keys: Sequence[str], rule: str, order: Sequence[str],
                          deliver, segment_rows: int) -> None:
    spark = batch.sparkSession
    state = state_table.read_state(spark, f"{out}/state", state_table.state_schema(StructType([batch.schema[k] for k in keys])),
                                   before=batch_id)
    rows = state_table.totalize_batch(batch, state, keys, rule, order, segment_rows=segment_rows)
    rows = spark.read.schema(rows.schema).parquet(write_batch_once(rows, f"{out}/rows", batch_id))
    if deliver is not None:
        deliver(rows.drop("running"), batch_id)
    write_batch_once(state_table.next_state(rows, state, keys, order), f"{out}/state", batch_id)


def totalize_with_state_table(readings: DataFrame, out: str, checkpoint: str, keys: Sequence[str] = ("name",),
                              rule: str = "add_reading", order: Sequence[str] = ("received_at", "seq"),
                              deliver=None, trigger: dict | None = None,
                              segment_rows: int = state_table.DEFAULT_SEGMENT_ROWS):
    """Running totals per key on a stream, spread over many tasks, with state in a table.

    Each micro-batch goes through ``totalize_micro_batch``.
    """
    return _writer(readings, checkpoint, trigger).foreachBatch(
        lambda batch, batch_id: totalize_micro_batch(batch, batch_id, out, keys, rule, order, deliver, segment_rows)).start()


def read_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows written by ``totalize_with_state_table`` (or ``cumulative_analytic``)."""
    return read_batches(spark, f"{out}/rows").drop("batch_id", "running")


def read_latest_state(spark: SparkSession, out: str, key_schema: StructType) -> DataFrame:
    """The state table after the last committed micro-batch (empty before the first)."""
    schema = state_table.state_schema(key_schema)
    state = state_table.read_state(spark, f"{out}/state", schema)
    return state if state is not None else spark.createDataFrame([], schema)


def cumulative_analytic(readings: DataFrame, out: str, checkpoint: str, sink: RowSink | None = None,
                        input_name: str | None = None, output_name: str | None = None,
                        printed: bool = True, trigger: dict | None = None):
    """Totalize a live feed of tagged readings per name once and deliver the totals to every sink.

    Readings of a name are taken in event order (``timestamp``, ``seq``)
    within a micro-batch and in arrival order across micro-batches, so a late
    reading counts where it arrives.  The totals of each micro-batch are
    written to ``<out>/rows`` (Parquet) and go on to the sinks of
    ``deliver_totals``.  ``input_name`` keeps only readings of that exact name;
    ``output_name`` relabels the totals in the sinks.
    """
    if input_name is not None:
        readings = readings.filter(F.col("name") == F.lit(input_name))

    def deliver(rows: DataFrame, batch_id: int) -> None:
        if output_name is not None:
            rows = rows.withColumn("name", F.lit(output_name))
        deliver_batch(rows, batch_id, out, sink, printed)

    return totalize_with_state_table(readings, out, checkpoint, ("name",), "add_reading", ("timestamp", "seq"),
                                     deliver=deliver, trigger=trigger)


def deliver_batch(rows: DataFrame, batch_id: int, out: str, sink: RowSink | None, printed: bool) -> None:
    """Hand finished totals to the text files, the callback sink and the console, each once per batch id."""
    rows = rows.select("device_id", "name", "tag", "value", "timestamp", "seq")
    lines = rows.select(reading_line().alias("value"))
    write_batch_once(lines, f"{out}/lines", batch_id, "text", maxRecordsPerFile=LINES_PER_FILE)
    if sink is not None:
        deliver_once(rows, sink, f"{out}/delivered", batch_id)
    if printed:
        console(rows)


def deliver_totals(totals: DataFrame, out: str, checkpoint: str, sink: RowSink | None = None, printed: bool = True,
                   trigger: dict | None = None):
    """Stream finished totals to every sink.

    The text lines (``name:value:timestamp``) go to ``<out>/lines``, a new file
    starting after ``LINES_PER_FILE`` lines; ``sink`` gets every row between
    its open and close hooks, the batch id as epoch; every row is printed.
    The totals themselves are already computed, so neither the cut into
    micro-batches nor a restart changes them.
    """
    return _writer(totals, checkpoint, trigger).foreachBatch(
        lambda rows, batch_id: deliver_batch(rows, batch_id, out, sink, printed)).start()


def totalize_to_table(readings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """The totalizer (a drop adds the reading again) per name in delivery order (``received_at``, ``seq``).

    Rows are in ``<out>/rows`` and the per-name state in ``<out>/state``.
    """
    return totalize_with_state_table(readings, out, checkpoint, ("name",), "add_reading", ("received_at", "seq"),
                                     trigger=trigger)


# Windows ---------------------------------------------------------------------

def windowed_to_table(stream: DataFrame, job, out: str, checkpoint: str, value: str,
                      delay: str = DEFAULT_DELAY, trigger: dict | None = None, **kw):
    """Apply a window operator with a watermark and append each closed window to Parquet.

    ``job`` is one of ``operators.windows``; in ``append`` mode each window is
    written once, after the watermark passes its end, and its state is then
    dropped.
    """
    clean = with_event_time(stream.filter(is_usable(value, "timestamp")), delay=delay)
    result = job(clean, value=value, **kw)
    return _writer(result, checkpoint, trigger).format("parquet").option("path", out).start()


def snapshot_upsert(counters: DataFrame, out: str, checkpoint: str, size: str = "60 seconds",
                    trigger: dict | None = None):
    """Counter snapshots kept current in a keyed table; late readings correct them.

    No watermark: a window stays open for corrections for ever, and each
    micro-batch emits only the snapshots it changed (``update`` mode), which
    are merged into the table by name and window end.
    """
    use_rocksdb_state(counters.sparkSession)
    clean = counters.filter(is_usable("value", "timestamp")).withColumn("event_time", F.timestamp_millis("timestamp"))
    snaps = windows.counter_snapshot(clean, keys=("name",), size=size)
    log = KeyedLog(out, ["name", "window_end"])
    return _writer(snaps, checkpoint, trigger, "update").foreachBatch(lambda b, i: log.append(b, i)).start()


def idle_count_stream(counters: DataFrame, out: str, checkpoint: str, gap_ms: int = 60_000,
                      delay: str = DEFAULT_DELAY, trigger: dict | None = None):
    """Running counts reported on event-time timers after ``gap_ms`` of silence.

    Rows behind the watermark are dropped before they reach the counter.
    """
    use_rocksdb_state(counters.sparkSession)
    clean = with_event_time(counters.filter(is_usable("value", "timestamp")), delay=delay)
    schema = StructType([StructField("name", StringType()), StructField("count", DoubleType()),
                         StructField("report_time", LongType())])
    reports = clean.drop("received_at").groupBy("name").transformWithStateInPandas(
        statefulProcessor=IdleCountProcessor("name", gap_ms), outputStructType=schema,
        outputMode="Append", timeMode="EventTime")
    return _writer(reports, checkpoint, trigger).format("parquet").option("path", out).start()


def exact_idle_count_stream(counters: DataFrame, out: str, checkpoint: str, gap_ms: int = 60_000, delay_ms: int = 5_000,
                            trigger: dict | None = None):
    """Running counts of on-time readings, reported after each silence of more than ``gap_ms``.

    A reading is late, and dropped, when it lies ``delay_ms`` or more behind
    the highest event time delivered before it, so the result does not depend
    on how the feed is cut into micro-batches.  Readings wait until nothing
    earlier can arrive on time any more; then an ordered scan counts them,
    each counter going on from the last row of its name in the micro-batch
    before.  ``exact_idle_reports`` reads the result.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = quality.with_highest_before(batch.filter(is_usable("value", "timestamp")))
        waiting, counted = _idle_state(spark, out, delay_ms, before=batch_id)
        # The highest reading is never late and always waits, so it carries the watermark on.
        seen = None if waiting is None else waiting.agg(F.max("timestamp")).first()[0]
        limit = F.greatest("seen", F.lit(seen).cast("long")) - F.lit(delay_ms)
        rows = rows.filter(limit.isNull() | (F.col("timestamp") > limit)).select("name", "value", "timestamp", "seq")
        rows = rows if waiting is None else rows.unionByName(waiting)
        rows = spark.read.schema(rows.schema).parquet(write_batch_once(rows, f"{out}/on_time", batch_id))
        top = rows.agg(F.max("timestamp")).first()[0]
        ready = rows.filter(F.col("timestamp") <= F.lit(None if top is None else top - delay_ms).cast("long"))
        counts = totals.running_counts(ready if counted is None else ready.unionByName(counted))
        write_batch_once(counts.filter(totals.silent_after(gap_ms)), f"{out}/silences", batch_id)

    return _writer(counters, checkpoint, trigger).foreachBatch(each).start()


def _idle_state(spark: SparkSession, out: str, delay_ms: int,
                before: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """What ``exact_idle_count_stream`` carries on: readings still waiting, and each name's last count as a reading."""
    reading = "name string, value double, timestamp long, seq long"
    rows = state_table.read_state(spark, f"{out}/on_time", reading, before)
    counts = state_table.read_state(spark, f"{out}/silences", "name string, timestamp long, count double, next_timestamp long",
                                    before)
    if rows is not None:
        top = rows.agg(F.max("timestamp")).first()[0]
        rows = rows.filter(F.col("timestamp") > F.lit(None if top is None else top - delay_ms).cast("long"))
    if counts is not None:
        counts = counts.filter("next_timestamp is null").select(
            "name", F.col("count").alias("value"), "timestamp", F.lit(-(1 << 63)).cast("long").alias("seq"))
    return rows, counts


def exact_idle_reports(spark: SparkSession, out: str, gap_ms: int = 60_000, delay_ms: int = 5_000) -> DataFrame:
    """``name``, ``count`` and ``report_time`` of each silence so far; the end of the feed counts as one."""
    waiting, counted = _idle_state(spark, out, delay_ms)
    ended = read_batches(spark, f"{out}/silences").filter("next_timestamp is not null")
    ended = ended.select("name", "count", (F.col("timestamp") + F.lit(gap_ms)).alias("report_time"))
    return ended.unionByName(totals.idle_reports(waiting.unionByName(counted), gap_ms=gap_ms))


def window_delta_balance_stream(readings: DataFrame, out: str, checkpoint: str, opening: float = 10000.0,
                                size: str = "60 seconds", delay: str = DEFAULT_DELAY,
                                trigger: dict | None = None):
    """Window deltas per tag as windows close, and each tag's running balance.

    The deltas come from a watermarked window aggregate; a state processor
    after it carries each tag's balance across micro-batches.
    """
    use_rocksdb_state(readings.sparkSession)
    clean = with_event_time(readings.filter(is_usable("value", "timestamp")), delay=delay)
    deltas = windows.window_delta(clean, keys=("tag",), size=size)
    schema = StructType([StructField("tag", StringType()), StructField("window_end", LongType()),
                         StructField("delta", DoubleType()), StructField("cumulative", DoubleType())])
    balances = deltas.groupBy("tag").transformWithStateInPandas(
        statefulProcessor=BalanceProcessor(["tag", "window_end", "delta"], opening),
        outputStructType=schema, outputMode="Append", timeMode="None")
    return _writer(balances, checkpoint, trigger).format("parquet").option("path", out).start()


def window_min_with_late_output(stream: DataFrame, out: str, checkpoint: str, keys: Sequence[str] = ("id",),
                                value: str = "temperature", size_ms: int = 15_000, delay_ms: int = 5_000,
                                trigger: dict | None = None):
    """Window minima that divert late rows into a side table instead of dropping them.

    The watermark is kept explicitly: after each micro-batch the highest
    event time seen so far goes to ``<out>/_watermark``.  In the next batch a
    row whose window ended at or before that time minus ``delay_ms`` is late
    and goes to ``<out>/late``; the others add partial minima to
    ``<out>/partials``.  ``late_output_views`` reads both back.  A replayed
    batch sees the same watermark and writes the same rows, which the views
    absorb.
    """
    marks = KeyedLog(f"{out}/_watermark", ["job"])
    late_log = KeyedLog(f"{out}/late", ["seq", "window_end"])
    parts = KeyedLog(f"{out}/partials", [*keys, "window_end", "batch"])
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if _exists(spark, f"{out}/_watermark"):
            prior = spark.read.parquet(f"{out}/_watermark").filter(F.col("batch_id") < batch_id)
            seen = prior.agg(F.max("max_seen")).first()[0]
        rows = batch.filter(is_usable(value, "timestamp"))
        start = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(size_ms))
        rows = rows.withColumn("window_end", start + F.lit(size_ms)).persist()
        try:
            cut = F.lit(None).cast("long") if seen is None else F.lit(int(seen) - delay_ms)
            is_late = cut.isNotNull() & (F.col("window_end") <= cut)
            late = rows.filter(is_late).withColumn("watermark", cut)
            late_log.append(late, batch_id)
            on_time = rows.filter(~is_late)
            partial = (on_time.groupBy(*keys, "window_end").agg(F.min(value).alias("min_value"))
                       .withColumn("batch", F.lit(int(batch_id))))
            parts.append(partial, batch_id)
            top = rows.agg(F.max("timestamp")).first()[0]
            new_seen = max(v for v in (seen, top) if v is not None) if (seen is not None or top is not None) else None
            if new_seen is not None:
                mark = spark.createDataFrame([("window", int(new_seen))], "job string, max_seen long")
                marks.append(mark, batch_id)
        finally:
            rows.unpersist()

    return _writer(stream, checkpoint, trigger).foreachBatch(each).start()


def snapshots_with_late_output(readings: DataFrame, out: str, checkpoint: str, delay_ms: int = 5_000, size_ms: int = 60_000,
                               trigger: dict | None = None):
    """Snapshots per tag and window, with the readings that come too late for their window in a side table.

    Each delivery hour is judged as one batch (``quality.late_by_delivery_hour``).
    A micro-batch may bring many hours, or a part of one, but no earlier hour
    than the batches before it.
    Late readings go to ``<out>/late``; all others add to the lowest value and
    number of rows of their window in ``<out>/snapshots``, which
    ``merged_snapshots`` reads.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.filter(is_usable("value", "timestamp"))
        earlier = state_table.read_state(spark, f"{out}/highest", "hour long, top long", batch_id)
        tops = quality.highest_by_delivery_hour(usable, earlier)
        tops = spark.read.schema(tops.schema).parquet(write_batch_once(tops, f"{out}/highest", batch_id))
        rows = quality.late_by_delivery_hour(usable, tops, delay_ms, size_ms)
        write_batch_once(rows.filter("late").drop("late"), f"{out}/late", batch_id)
        on_time = rows.filter("not late").groupBy("tag", "window_end")
        write_batch_once(on_time.agg(F.min("value").alias("value"), F.count(F.lit(1)).alias("rows")), f"{out}/snapshots", batch_id)

    return _writer(readings, checkpoint, trigger).foreachBatch(each).start()


def merged_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot table of ``snapshots_with_late_output``: one row per tag and window."""
    parts = read_batches(spark, f"{out}/snapshots").groupBy("tag", "window_end")
    merged = parts.agg(F.min("value").alias("value"), F.sum("rows").alias("rows"))
    return merged.select("tag", F.lit("CUMULATIVE").alias("label"), "value", "window_end", "rows")


def late_output_views(spark: SparkSession, out: str, schema: StructType, keys: Sequence[str] = ("id",),
                      value: str = "temperature", delay_ms: int = 5_000):
    """``(closed window minima, late rows)`` of ``window_min_with_late_output``.

    ``schema`` is the schema of the input stream; an empty log reads as empty.
    """
    key_fields = [schema[k] for k in keys]
    part_schema = StructType(key_fields + [StructField("window_end", LongType()),
                                           StructField("min_value", schema[value].dataType),
                                           StructField("batch", LongType())])
    parts = KeyedLog(f"{out}/partials", [*keys, "window_end", "batch"], part_schema).view(spark)
    mark_schema = StructType([StructField("job", StringType()), StructField("max_seen", LongType())])
    mark = KeyedLog(f"{out}/_watermark", ["job"], mark_schema).view(spark).agg(F.max("max_seen")).first()[0]
    closed = parts.groupBy(*keys, "window_end").agg(F.min("min_value").alias("min_value"))
    if mark is not None:
        closed = closed.filter(F.col("window_end") <= F.lit(int(mark) - delay_ms))
    late_schema = StructType(list(schema.fields) + [StructField("window_end", LongType()),
                                                    StructField("watermark", LongType())])
    late = KeyedLog(f"{out}/late", ["seq", "window_end"], late_schema).view(spark)
    return closed, late


# Words and messages -----------------------------------------------------------

def word_count_stream(lines: DataFrame, out: str, checkpoint: str, text: str = "value",
                      trigger: dict | None = None):
    """Running count per non-empty word, merged into a keyed table as lines arrive.

    The aggregation state lives in the checkpoint, so a restart continues the
    counts; each micro-batch merges only the words it changed.
    """
    counts = lines.select(F.explode(words(text)).alias("word")).groupBy("word").count()
    log = KeyedLog(out, ["word"])
    return _writer(counts, checkpoint, trigger, "update").foreachBatch(lambda b, i: log.append(b, i)).start()


def ingest_messages_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Validate gateway messages as they arrive: readings to ``<out>/readings``, the rest to ``<out>/quarantine``.

    Each micro-batch is written once per batch id, so a replay repeats no
    message; ``read_batches`` reads both outputs.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            write_batch_once(valid_readings(parsed), f"{out}/readings", batch_id)
            write_batch_once(quarantined(parsed), f"{out}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    return _writer(messages, checkpoint, trigger).foreachBatch(each).start()


def totalize_messages_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """From gateway messages to published totals: validate, total per tag in ``msg_id`` order, publish.

    Each valid message gives one message in ``<out>/feed`` whose ``payload`` is
    the reading with its tag's running total for a value, itself a valid
    gateway payload.  Invalid messages go to ``<out>/quarantine`` with a reason
    and change no total.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_messages(batch)
        parsed = spark.read.schema(parsed.schema).parquet(write_batch_once(parsed, f"{out}/parsed", batch_id))
        write_batch_once(quarantined(parsed), f"{out}/quarantine", batch_id)
        totalize_micro_batch(valid_readings(parsed), batch_id, f"{out}/totals", ("tag",), "add_reading", ("msg_id",),
                             deliver=publish)

    def publish(rows: DataFrame, batch_id: int) -> None:
        payload = F.to_json(F.struct("device_id", "name", "tag", "value", "timestamp")).alias("payload")
        write_batch_once(rows.select("msg_id", "tag", "timestamp", "value", payload), f"{out}/feed", batch_id)

    return _writer(messages, checkpoint, trigger).foreachBatch(each).start()


def print_and_keep(df: DataFrame, job: str, out: str, checkpoint: str, output_mode: str = "append",
                   keys: Sequence[str] | None = None, trigger: dict | None = None):
    """Keep each micro-batch's rows under ``out`` and print every one of them on the console.

    Rows are kept as ``job`` and a JSON ``row``.  In ``update`` mode give the
    result's ``keys``: rows are kept as they are, for a ``KeyedLog`` in which
    the latest per key wins.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        if not keys:
            batch = batch.select(F.lit(job).alias("job"), F.to_json(F.struct(*batch.columns)).alias("row"))
        console(batch.sparkSession.read.schema(batch.schema).parquet(write_batch_once(batch, out, batch_id)))

    return _writer(df, checkpoint, trigger, output_mode).foreachBatch(each).start()
