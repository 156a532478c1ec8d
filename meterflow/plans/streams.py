"""Stream jobs run over stored tables until the stored data is used up.

Each function replays a table through its stream job with
``trigger(availableNow=True)``, waits for it, and returns what the job wrote.
Output and checkpoint go to a new folder under the session's checkpoint root
(``session.run_folder``).  Pass ``max_files_per_trigger`` to cut a table kept
as several files into several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions import is_usable, words
from meterflow.operators import totals, windows
from meterflow.operators.cleaning import with_event_time
from meterflow.session import run_folder
from meterflow.sinks.outputs import KeyedLog, read_batches
from meterflow.sources import read_line_stream, read_table
from meterflow.streaming import jobs

ANALYTICS = ("cumulative",)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark, folder, table, max_files_per_trigger=None):
    return read_table(spark, folder, table, stream=True, max_files_per_trigger=max_files_per_trigger)


def _finished_totals(spark: SparkSession, folder: str, base: str, keys: tuple[str, ...], input_name: str | None = None,
                     output_name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Totals of the stored readings, computed and written once, as a table and as a stream."""
    readings = read_table(spark, folder, "meter_readings")
    if input_name is not None:
        readings = readings.filter(F.col("name") == F.lit(input_name))
    rows = totals.totalize(readings, keys=keys).select("device_id", "name", "tag", "value", "timestamp", "seq")
    if output_name is not None:
        rows = rows.withColumn("name", F.lit(output_name))
    rows.write.parquet(f"{base}/totals")
    return spark.read.schema(rows.schema).parquet(f"{base}/totals"), spark.readStream.schema(rows.schema).parquet(f"{base}/totals")


def cumulative_analytic(spark: SparkSession, folder: str, input_name: str | None = None, output_name: str | None = None,
                        keys: tuple[str, ...] = ("name",), printed: bool = True) -> DataFrame:
    """Totalize tagged readings per name and deliver them to a callback, text files and the console.

    The totals come from one ordered scan of the stored table; a checkpointed
    stream then takes them to the sinks.  ``input_name`` keeps only readings of
    that exact name; ``output_name`` relabels the totals.  Returns the
    delivered rows; the text lines are under ``<run>/out/lines``.
    """
    base = run_folder(spark, "cumulative_analytic")
    rows, stream = _finished_totals(spark, folder, base, keys, input_name, output_name)
    delivered = spark.sparkContext.accumulator(0)
    _run(jobs.deliver_totals(stream, f"{base}/out", f"{base}/checkpoint", jobs.CountingSink(delivered), printed))
    return rows


def cumulative_analytic_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """The same totals and sinks per tag, so that devices sharing a measurement name keep separate totals."""
    return cumulative_analytic(spark, folder, keys=("tag",))


def run_named_analytic(spark: SparkSession, folder: str, analytic: str = "cumulative",
                       input_name: str = "FLOW_TOTAL", output_name: str = "FLOW_TOTAL_CUM") -> DataFrame:
    """Run an analytic chosen by name; unknown names are refused before anything runs."""
    if analytic not in ANALYTICS:
        raise ValueError(f"unknown analytic {analytic!r}; known: {', '.join(ANALYTICS)}")
    return cumulative_analytic(spark, folder, input_name=input_name, output_name=output_name)


def checkpointed_totalize_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per name in delivery order (a drop adds the reading again), kept across restarts."""
    base = run_folder(spark, "checkpointed_totalize_stream")
    q = jobs.totalize_to_table(_stream(spark, folder, "meter_readings", max_files_per_trigger),
                               f"{base}/out", f"{base}/checkpoint")
    _run(q)
    return jobs.read_rows(spark, f"{base}/out").select("seq", "name", "value")


def meter_total_state_upsert(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each name's current totalizer state (delivery order), merged batch by batch."""
    base = run_folder(spark, "meter_total_state_upsert")
    stream = _stream(spark, folder, "meter_readings", max_files_per_trigger)
    q = jobs.totalize_to_table(stream, f"{base}/out", f"{base}/checkpoint")
    _run(q)
    keys = StructType([stream.schema["name"]])
    return jobs.read_latest_state(spark, f"{base}/out", keys).select(
        "name", "total", "previous_value", "readings", "last_received_at")


def counter_snapshot_upsert(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """60 s counter snapshots kept current as corrections arrive."""
    base = run_folder(spark, "counter_snapshot_upsert")
    q = jobs.snapshot_upsert(_stream(spark, folder, "counter_readings", max_files_per_trigger),
                             f"{base}/out", f"{base}/checkpoint")
    _run(q)
    return KeyedLog(f"{base}/out", ["name", "window_end"]).view(
        spark, ["name", "label", "value", "window_end", "rows"])


def _windowed(spark, folder, table, job, value, name, max_files_per_trigger=None, **kw) -> DataFrame:
    base = run_folder(spark, name)
    q = jobs.windowed_to_table(_stream(spark, folder, table, max_files_per_trigger), job,
                               f"{base}/out", f"{base}/checkpoint", value, **kw)
    _run(q)
    return spark.read.parquet(f"{base}/out")


def window_min_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lowest temperature per sensor per 15 s window, each window once when it closes."""
    return _windowed(spark, folder, "sensor_readings", windows.window_min, "temperature", "window_min_stream",
                     max_files_per_trigger, size="15 seconds")


def window_avg_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Average temperature per sensor per 15 s window on a stream."""
    return _windowed(spark, folder, "sensor_readings", windows.window_avg, "temperature", "window_avg_stream",
                     max_files_per_trigger, size="15 seconds")


def window_min_max_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lowest and highest temperature per sensor per 5 s window on a stream."""
    return _windowed(spark, folder, "sensor_readings", windows.window_min_max, "temperature",
                     "window_min_max_stream", max_files_per_trigger, size="5 seconds")


def counter_snapshot_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """60 s counter snapshots on a stream of untagged counter readings."""
    return _windowed(spark, folder, "counter_readings", windows.counter_snapshot, "value",
                     "counter_snapshot_stream", max_files_per_trigger, keys=("name",), size="60 seconds")


def idle_count_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts reported on event-time timers after 60 s of silence."""
    base = run_folder(spark, "idle_count_stream")
    q = jobs.idle_count_stream(_stream(spark, folder, "counter_readings", max_files_per_trigger),
                               f"{base}/out", f"{base}/checkpoint")
    _run(q)
    return spark.read.parquet(f"{base}/out")


def idle_count_stream_exact(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of on-time readings, reported after each silence of more than 60 s."""
    base = run_folder(spark, "idle_count_stream_exact")
    _run(jobs.exact_idle_count_stream(_stream(spark, folder, "counter_readings", max_files_per_trigger),
                                      f"{base}/out", f"{base}/checkpoint"))
    return jobs.exact_idle_reports(spark, f"{base}/out")


def late_row_side_output_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings that came too late for their 60 s snapshot, each delivery hour judged as one batch.

    The result is the same however the hours are cut into files.
    """
    base = run_folder(spark, "late_row_side_output_stream")
    _run(jobs.snapshots_with_late_output(_stream(spark, folder, "meter_readings", max_files_per_trigger),
                                         f"{base}/out", f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/out/late").drop("batch_id")


def totalize_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gateway messages validated, totalized per tag and published as messages again."""
    base = run_folder(spark, "totalize_messages")
    _run(jobs.totalize_messages_stream(_stream(spark, folder, "reading_messages", max_files_per_trigger),
                                       f"{base}/out", f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/out/feed").drop("batch_id")


def cumulative_window_delta_stream(spark: SparkSession, folder: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Window deltas per tag and their running balance from 10000, on a stream."""
    base = run_folder(spark, "cumulative_window_delta_stream")
    q = jobs.window_delta_balance_stream(_stream(spark, folder, "meter_readings", max_files_per_trigger),
                                         f"{base}/out", f"{base}/checkpoint")
    _run(q)
    return spark.read.parquet(f"{base}/out")


def socket_word_count(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts over a stream of text lines, kept across restarts."""
    base = run_folder(spark, "socket_word_count")
    lines = read_line_stream(spark, f"{folder.rstrip('/')}/text_lines*.parquet", max_files_per_trigger, fmt="parquet")
    _run(jobs.word_count_stream(lines, f"{base}/out", f"{base}/checkpoint"))
    counts = KeyedLog(f"{base}/out", ["word"])
    counts.compact(spark)
    return counts.view(spark, ["word", "count"])


def ingest_meter_messages_stream(spark: SparkSession, folder: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Gateway messages validated as a checkpointed stream; returns the readings table."""
    base = run_folder(spark, "ingest_meter_messages_stream")
    q = jobs.ingest_messages_stream(_stream(spark, folder, "reading_messages", max_files_per_trigger),
                                    f"{base}/out", f"{base}/checkpoint")
    _run(q)
    return read_batches(spark, f"{base}/out/readings").select(
        "msg_id", "gateway", "received_at", "device_id", "name", "tag", "value", "timestamp")


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the four feeds on the console: totals, snapshots, window minima and word counts.

    Each stream job prints all rows of its micro-batches as they complete and
    keeps them; the rows are returned as ``job`` and a JSON ``row``.
    """
    _, meters = _finished_totals(spark, folder, run_folder(spark, "console_sink"), ("name",))
    counters = with_event_time(_stream(spark, folder, "counter_readings").filter(is_usable()), delay="5 seconds")
    snaps = windows.counter_snapshot(counters, keys=("name",))
    sensors = with_event_time(_stream(spark, folder, "sensor_readings").filter(is_usable("temperature")),
                              delay="5 seconds")
    minima = windows.window_min(sensors)
    text = _stream(spark, folder, "text_lines")
    counts = text.select(F.explode(words("value")).alias("word")).groupBy("word").count()
    started = []
    for name, df, mode, keys in (("totals", meters, "append", None), ("snapshots", snaps, "append", None),
                                 ("window_min", minima, "append", None), ("word_count", counts, "update", ["word"])):
        base = run_folder(spark, f"console_sink-{name}")
        q = jobs.print_and_keep(df, name, f"{base}/out", f"{base}/checkpoint", mode, keys)
        started.append((name, df, keys, base, q))
    # the four feeds run side by side; wait for all of them
    for *_, q in started:
        _run(q)
    results = []
    for name, df, keys, base, _ in started:
        if keys:
            kept = KeyedLog(f"{base}/out", keys).view(spark, df.columns)
            results.append(kept.select(F.lit(name).alias("job"), F.to_json(F.struct(*df.columns)).alias("row")))
        else:
            results.append(read_batches(spark, f"{base}/out").select("job", "row"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
