"""Batch jobs on what meters' consumption is used for, over tables kept as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import is_usable
from meterflow.operators import consumption
from meterflow.operators.asof import as_of_join
from meterflow.operators.silence import silences, silent_per_hour
from meterflow.plans.batch import hourly_load_profile, landed_meter_readings
from meterflow.session import run_folder
from meterflow.sinks.outputs import write_snapshot
from meterflow.sources import read_meter_readings, read_sensor_readings

OUTDOOR_SENSOR = "sensor_1"


def _outdoor(spark: SparkSession, folder: str, sensor: str) -> DataFrame:
    """Usable temperatures of the outdoor sensor."""
    return read_sensor_readings(spark, folder).filter((F.col("id") == sensor) & is_usable("temperature"))


def readings_with_temperature(spark: SparkSession, folder: str, sensor: str = OUTDOOR_SENSOR) -> DataFrame:
    """Each usable meter reading with the outdoor temperature last measured at its time, however long ago."""
    readings = read_meter_readings(spark, folder).filter(is_usable()).select("seq", "tag", "timestamp", "value")
    measured = _outdoor(spark, folder, sensor).select("timestamp", "temperature", "seq")
    joined = as_of_join(readings, measured, order=("seq",))
    return joined.select("seq", "tag", "timestamp", "value", "latest.temperature", F.col("latest.timestamp").alias("measured_at"))


def consumption_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every counter's consumption with subtotals per measurement, device and day; repeated deliveries count once."""
    return consumption.consumption_report(landed_meter_readings(spark, folder))


def billing_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Daily consumption per tag as billed at the day's end, next to what it is with late readings."""
    return consumption.billing_corrections(read_meter_readings(spark, folder))


def peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The highest consumption per tag and UTC day in any 15 minutes."""
    return consumption.peak_demand(read_meter_readings(spark, folder))


def silent_meters_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Tags silent for more than 60 s, per UTC clock hour: how many, and how many at once."""
    readings = read_meter_readings(spark, folder).filter(is_usable() & F.col("tag").isNotNull())
    return silent_per_hour(silences(readings))


def consumption_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The hour at which each tag's consumption moved to another level, as leaks and faults make it."""
    return consumption.level_shifts(hourly_load_profile(spark, folder))


def energy_signature(spark: SparkSession, folder: str, sensor: str = OUTDOOR_SENSOR) -> DataFrame:
    """How each tag's hourly consumption depends on the outdoor temperature."""
    hour = F.timestamp_millis(F.floor(F.col("timestamp") / 3_600_000) * 3_600_000).alias("hour_start")
    temperatures = _outdoor(spark, folder, sensor).groupBy(hour).agg(F.avg("temperature").alias("temperature"))
    return consumption.energy_signature(hourly_load_profile(spark, folder), temperatures)


def load_shape_clusters(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Counters in four groups by the time of day at which they consume.

    The groups' typical days go to ``<target>/centres`` as a new snapshot
    (``sinks.write_snapshot``): ``cluster`` and ``centre``, the share of each
    UTC hour.
    """
    target = target or run_folder(spark, "load_shape_clusters")
    shapes = consumption.load_shapes(hourly_load_profile(spark, folder))
    shapes = spark.read.schema(shapes.schema).parquet(write_snapshot(shapes, f"{target}/shapes"))
    clustered, centres = consumption.cluster_shapes(shapes)
    write_snapshot(centres, f"{target}/centres")
    return clustered.select("tag", "cluster", "distance")
