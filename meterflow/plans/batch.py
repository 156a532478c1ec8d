"""Batch jobs over the raw tables kept as ``<folder>/<table>.parquet``.

Each job reads its tables with the declared schema, so Spark prunes columns
and pushes the usable-row filter into the Parquet scan, and returns a lazy
DataFrame with the job's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import is_usable, reading_line
from meterflow.operators import quality, totals, windows, words
from meterflow.operators.cleaning import clean_readings, dedupe_readings, land_readings, select_measure
from meterflow.session import run_folder
from meterflow.sinks.outputs import console, read_snapshot, write_snapshot
from meterflow.sources import (
    read_counter_readings,
    read_meter_readings,
    read_reading_messages,
    read_sensor_readings,
    read_text_lines,
)
from meterflow.sources.messages import parse_messages, quarantined, valid_readings

READING_COLUMNS = ["device_id", "name", "tag", "value", "timestamp", "seq"]


# Cleaning and landing ----------------------------------------------------

def clean_meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Usable tagged readings (a time and a non-NaN value) with ``event_time``."""
    return clean_readings(read_meter_readings(spark, folder),
                          columns=["device_id", "name", "tag", "value", "timestamp", "seq"])


def clean_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Usable temperature readings with ``event_time``."""
    return clean_readings(read_sensor_readings(spark, folder), value="temperature",
                          columns=["id", "timestamp", "temperature", "seq"])


def dedupe_meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged readings with repeated deliveries removed (lowest ``seq`` kept)."""
    return dedupe_readings(read_meter_readings(spark, folder))


def landed_meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that ``land_meter_readings`` writes: deduplicated, usable, with ``day``."""
    return land_readings(read_meter_readings(spark, folder))


def land_meter_readings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write deduplicated, usable readings as a table partitioned by UTC event day.

    Each run writes a complete new snapshot of the table under ``target``
    (see ``sinks.write_snapshot``) and the table reads as its newest
    snapshot, so a rerun replaces every day it covers and never adds a second
    copy, and nothing written before is deleted.  Rows are gathered by day
    before the write, a busy day in several tasks, so the number of files
    follows the size of the data.  Returns the table.
    """
    target = target or run_folder(spark, "landed_meter_readings")
    rows = landed_meter_readings(spark, folder)
    write_snapshot(rows.hint("rebalance", "day"), target, partition_by=["day"])
    back = read_snapshot(spark, target)
    return back.select("device_id", "name", "tag", "value", "timestamp", "received_at", "seq", "day")


# Totals --------------------------------------------------------------------

def totalized_readings(spark: SparkSession, folder: str, keys=("name",), rule: str = "add_reading") -> DataFrame:
    return totals.totalize(read_meter_readings(spark, folder), keys=keys, rule=rule).select(*READING_COLUMNS)


def totalize_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per measurement name; a drop adds the reading again."""
    return totalized_readings(spark, folder, ("name",), "add_reading")


def totalize_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per name that survives resets: after a drop only the reading is added."""
    return totalized_readings(spark, folder, ("name",), "restart")


def totalize_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Running total keyed by tag (a drop adds the reading again), one total per device measurement."""
    return totalized_readings(spark, folder, ("tag",), "add_reading")


def meter_reset_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading lower than the previous reading of its tag."""
    d = totals.drops(read_meter_readings(spark, folder), keys=("tag",))
    return d.select("tag", "seq", "timestamp", "previous_value", "value")


def daily_meter_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption per tag and UTC day, counting across resets."""
    return totals.daily_consumption(read_meter_readings(spark, folder), keys=("tag",)).select(
        "tag", "day", "consumption", "readings")


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption per tag and UTC clock hour, with what a reporting gap hides spread over its hours."""
    return totals.hourly_load(read_meter_readings(spark, folder), keys=("tag",))


def idle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per counter, reported after more than 60 s of silence."""
    return totals.idle_reports(read_counter_readings(spark, folder), keys=("name",), gap_ms=60_000)


def temperature_jump_alerts(spark: SparkSession, folder: str, threshold: float = 25.0) -> DataFrame:
    """Readings more than ``threshold`` degrees above the sensor's previous reading."""
    r = totals.rises(read_sensor_readings(spark, folder), threshold, keys=("id",), value="temperature")
    return r.select("id", "seq", "timestamp", "previous_temperature", "temperature", "rise")


# Windows -------------------------------------------------------------------

def _clean_counters(spark, folder):
    return clean_readings(read_counter_readings(spark, folder))


def _clean_sensors(spark, folder):
    temperatures = select_measure(read_sensor_readings(spark, folder), ("id",), "temperature", out="temperature")
    return clean_readings(temperatures, value="temperature")


def _printed(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` once, print every one of them, and return the written table."""
    path = f"{run_folder(rows.sparkSession, job)}/rows"
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    console(rows)
    return rows


def counter_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per counter and 60 s window: lowest reading labelled CUMULATIVE, window end, rows."""
    return windows.counter_snapshot(_clean_counters(spark, folder), keys=("name",))


def counter_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """The counter snapshots, printed and returned."""
    return _printed(counter_snapshots(spark, folder), "counter_snapshot_job")


def tagged_counter_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The counter snapshot over tagged readings, keyed by tag."""
    return windows.counter_snapshot(clean_readings(read_meter_readings(spark, folder)), keys=("tag",))


def snapshot_idle_count(spark: SparkSession, folder: str) -> DataFrame:
    """60 s counter snapshots, then a count reported when a counter's snapshots stop."""
    snaps = counter_snapshots(spark, folder).select(
        "name", "value", F.col("window_end").alias("timestamp"))
    return totals.idle_reports(snaps, keys=("name",), gap_ms=60_000, order=("timestamp",))


def window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest temperature per sensor per 15 s window."""
    return windows.window_min(_clean_sensors(spark, folder), size="15 seconds")


def window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Average temperature per sensor per 15 s window, with the row count."""
    return windows.window_avg(_clean_sensors(spark, folder), size="15 seconds")


def window_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest temperature per sensor per 5 s window."""
    return windows.window_min_max(_clean_sensors(spark, folder), size="5 seconds")


def sensor_window_stats(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The sensor job: 15 s minima, with 15 s averages and 5 s lows and highs written alongside.

    The averages go to ``<target>/window_avg``, the lows and highs to
    ``<target>/window_min_max`` and the minima to ``<target>/window_min``, each
    as a new snapshot (``sinks.write_snapshot``); the minima are printed and
    returned.
    """
    target = target or run_folder(spark, "sensor_window_stats")
    clean = _clean_sensors(spark, folder)
    write_snapshot(windows.window_avg(clean, size="15 seconds"), f"{target}/window_avg")
    write_snapshot(windows.window_min_max(clean, size="5 seconds"), f"{target}/window_min_max")
    write_snapshot(windows.window_min(clean, size="15 seconds"), f"{target}/window_min")
    result = read_snapshot(spark, f"{target}/window_min")
    console(result)
    return result


def readme_delta_totalizer(spark: SparkSession, folder: str, opening: float = 10000.0) -> DataFrame:
    """Last-minus-first reading per tag per 60 s window, and a running balance."""
    deltas = windows.window_delta(clean_readings(read_meter_readings(spark, folder)), keys=("tag",))
    return windows.cumulative_window_delta(deltas, keys=("tag",), opening=opening).select(
        "tag", "window_end", "delta", "cumulative")


def approx_sensor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile per sensor per hour, exact count."""
    return windows.window_percentiles(_clean_sensors(spark, folder), size="1 hour")


def approx_distinct_meters_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tags reporting per UTC hour."""
    m = read_meter_readings(spark, folder).filter(F.col("timestamp").isNotNull() & F.col("tag").isNotNull())
    return windows.distinct_per_hour(m, "tag")


# Quality -------------------------------------------------------------------

def late_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings at or below the 5 s watermark of everything delivered before them."""
    late = quality.late_readings(read_meter_readings(spark, folder), delay_ms=5_000)
    return late.select("seq", "tag", "timestamp", "received_at", "behind_ms")


def late_row_side_output(spark: SparkSession, folder: str, window_ms: int = 15_000,
                         delay_ms: int = 5_000) -> DataFrame:
    """Readings that a 15 s window job with 5 s of allowed disorder drops as late.

    Delivery order is ``received_at``, then ``seq``; a usable reading is
    diverted when its window ended at or before the watermark of everything
    delivered before it.  Covers sensor readings (keyed by id) and tagged meter
    readings (keyed by tag); ``streaming.jobs.window_min_with_late_output``
    does the same on a live stream.
    """
    parts = []
    for table, reader, key, value in (("sensor_readings", read_sensor_readings, "id", "temperature"),
                                      ("meter_readings", read_meter_readings, "tag", "value")):
        rows = reader(spark, folder).filter(is_usable(value, "timestamp"))
        late = quality.late_readings(rows, delay_ms=delay_ms, window_ms=window_ms)
        parts.append(late.select(F.lit(table).alias("source"), F.col(key).alias("key"), "seq", "timestamp",
                                 "received_at", F.col(value).alias("value"), "window_end", "watermark"))
    return parts[0].unionByName(parts[1])


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, counts of each defect in its delivered readings."""
    return quality.quality_report(read_meter_readings(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names stored in several spellings that differ only in case or edge spaces."""
    return quality.name_variants(read_meter_readings(spark, folder))


def format_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable reading as one ``name:value:timestamp`` line."""
    r = clean_readings(read_meter_readings(spark, folder))
    return r.select("seq", reading_line().alias("line"))


# Messages ------------------------------------------------------------------

def parsed_meter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from the valid gateway messages (lazy, nothing written)."""
    return valid_readings(parse_messages(read_reading_messages(spark, folder)))


def ingest_meter_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate gateway messages; write readings to ``<target>/readings`` and the rest to ``<target>/quarantine``.

    The payloads are parsed once: the parsed messages are checkpointed to
    the shared checkpoint folder and both tables are written from there, each
    as a new snapshot.  Returns the readings table.
    """
    from meterflow.session import checkpoint_root, run_folder

    checkpoint_root(spark)
    target = target or run_folder(spark, "ingest_meter_messages")
    parsed = parse_messages(read_reading_messages(spark, folder)).checkpoint(eager=True)
    write_snapshot(valid_readings(parsed), f"{target}/readings")
    write_snapshot(quarantined(parsed), f"{target}/quarantine")
    return read_snapshot(spark, f"{target}/readings")


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The gateway messages that fail validation, whole, with a reason."""
    return quarantined(parse_messages(read_reading_messages(spark, folder)))


# Words ---------------------------------------------------------------------

def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all lines, the empty token included, printed and returned."""
    return _printed(words.word_count(read_text_lines(spark, folder), keep_empty=True), "batch_word_count")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line and position."""
    return words.tokenize_lines(read_text_lines(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a non-empty word with the word's count so far."""
    return words.running_word_count(read_text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent non-empty words."""
    return words.top_words(read_text_lines(spark, folder), 20)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct non-empty words."""
    return words.approx_distinct_words(read_text_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every word above 0.1% of all tokens, with its count."""
    return words.frequent_words(read_text_lines(spark, folder), 0.001, 0.0008)
