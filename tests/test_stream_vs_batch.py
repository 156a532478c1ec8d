"""Stream jobs over a whole table equal their batch forms on what the final watermark has closed."""

import pytest
from pyspark.sql import functions as F

from compare import rows_equal, spark_rows
from meterflow.plans import batch, streams

DELAY_MS = 5_000

PAIRS = {
    "window_min": (streams.window_min_stream, batch.window_min, "sensor_readings", "temperature", "window_end"),
    "window_avg": (streams.window_avg_stream, batch.window_avg, "sensor_readings", "temperature", "window_end"),
    "window_min_max": (streams.window_min_max_stream, batch.window_min_max, "sensor_readings", "temperature",
                       "window_end"),
    "counter_snapshot": (streams.counter_snapshot_stream, batch.counter_snapshot_job, "counter_readings", "value",
                         "window_end"),
    "idle_count": (streams.idle_count_stream, batch.idle_count, "counter_readings", "value", "report_time"),
    "window_delta": (streams.cumulative_window_delta_stream, batch.readme_delta_totalizer, "meter_readings",
                     "value", "window_end"),
}


def watermark(spark, folder, table, value):
    t = spark.read.parquet(f"{folder}/{table}.parquet")
    usable = F.col("timestamp").isNotNull() & F.col(value).isNotNull() & ~F.isnan(F.col(value))
    return t.filter(usable).agg(F.max("timestamp")).first()[0] - DELAY_MS


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_equals_batch_on_closed_output(spark, data_root, name):
    stream_job, batch_job, table, value, time_col = PAIRS[name]
    folder = f"{data_root}/sf0.01"
    got = stream_job(spark, folder)
    want = batch_job(spark, folder).filter(F.col(time_col) <= F.lit(watermark(spark, folder, table, value)))
    ok, msg = rows_equal(spark_rows(got.select(*want.columns)), spark_rows(want))
    assert ok, msg
