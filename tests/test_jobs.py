"""Jobs with side effects: their written tables and reruns."""

import json
import os

from pyspark.sql import functions as F

from compare import rows_equal, spark_rows
from meterflow.plans import batch, streams
from meterflow.sinks.outputs import read_snapshot


def test_landing_twice_leaves_the_same_table(spark, data_root, scratch):
    folder, target = f"{data_root}/odd", os.path.join(scratch, "landed")
    first = spark_rows(batch.land_meter_readings(spark, folder, target))
    second = batch.land_meter_readings(spark, folder, target)
    assert rows_equal(first, spark_rows(second))[0]
    assert second.groupBy("seq").count().filter("count > 1").count() == 0
    snapshots = sorted(d.path for d in os.scandir(target) if d.name.startswith("snapshot="))
    assert len(snapshots) == 2
    days = {str(r["day"]) for r in second.select("day").distinct().collect()}
    assert {d.name.split("=", 1)[1] for d in os.scandir(snapshots[-1]) if d.name.startswith("day=")} == days


def test_sensor_job_writes_its_side_tables(spark, data_root, scratch):
    folder, target = f"{data_root}/sf0.01", os.path.join(scratch, "sensor")
    minima = batch.sensor_window_stats(spark, folder, target)
    assert rows_equal(spark_rows(minima), spark_rows(batch.window_min(spark, folder)))[0]
    avg = read_snapshot(spark, f"{target}/window_avg")
    assert rows_equal(spark_rows(avg), spark_rows(batch.window_avg(spark, folder).select(*avg.columns)))[0]
    mm = read_snapshot(spark, f"{target}/window_min_max")
    assert rows_equal(spark_rows(mm), spark_rows(batch.window_min_max(spark, folder).select(*mm.columns)))[0]


def test_ingest_writes_readings_and_quarantine(spark, data_root, scratch):
    folder, target = f"{data_root}/odd", os.path.join(scratch, "ingest")
    readings = batch.ingest_meter_messages(spark, folder, target)
    bad = read_snapshot(spark, f"{target}/quarantine")
    total = spark.read.parquet(f"{folder}/reading_messages.parquet").count()
    assert readings.count() + bad.count() == total
    assert readings.join(bad, "msg_id").count() == 0


def test_console_job_keeps_what_the_feeds_produced(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = streams.console_sink(spark, folder)
    by_job = {}
    for r in rows.collect():
        by_job.setdefault(r["job"], []).append(json.loads(r["row"]))
    totals = batch.totalize_by_name(spark, folder)
    assert len(by_job["totals"]) == totals.count()
    words = {w["word"]: w["count"] for w in by_job["word_count"]}
    from meterflow.operators.words import word_count
    from meterflow.sources import read_text_lines
    want = {r["word"]: r["count"] for r in word_count(read_text_lines(spark, folder)).collect()}
    assert words == want
    t = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    usable = F.col("timestamp").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    mark = t.filter(usable).agg(F.max("timestamp")).first()[0] - 5000
    closed = batch.window_min(spark, folder).filter(F.col("window_end") <= mark)
    assert len(by_job["window_min"]) == closed.count()


def test_unknown_analytic_is_refused(spark, data_root):
    import pytest

    with pytest.raises(ValueError, match="unknown analytic"):
        streams.run_named_analytic(spark, f"{data_root}/sf0.001", analytic="average")


def test_named_analytic_keeps_only_its_input_name(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = streams.run_named_analytic(spark, folder)
    assert {r["name"] for r in rows.select("name").distinct().collect()} <= {"FLOW_TOTAL_CUM"}
    src = spark.read.parquet(f"{folder}/meter_readings.parquet")
    usable = F.col("timestamp").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    assert rows.count() == src.filter(usable & (F.col("name") == "FLOW_TOTAL")).count()
