"""Declared schemas of the raw tables and of the main outputs."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

METER_READINGS = StructType(
    [
        StructField("device_id", StringType()),
        StructField("name", StringType()),
        StructField("tag", StringType()),
        StructField("value", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("received_at", TimestampType()),
        StructField("seq", LongType()),
    ]
)

COUNTER_READINGS = StructType(
    [
        StructField("name", StringType()),
        StructField("value", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("received_at", TimestampType()),
        StructField("seq", LongType()),
    ]
)

SENSOR_READINGS = StructType(
    [
        StructField("id", StringType()),
        StructField("timestamp", LongType()),
        StructField("temperature", DoubleType()),
        StructField("received_at", TimestampType()),
        StructField("seq", LongType()),
    ]
)

TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("value", StringType()),
    ]
)

READING_MESSAGES = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("gateway", StringType()),
        StructField("payload", StringType()),
    ]
)

TABLES = {
    "meter_readings": METER_READINGS,
    "counter_readings": COUNTER_READINGS,
    "sensor_readings": SENSOR_READINGS,
    "text_lines": TEXT_LINES,
    "reading_messages": READING_MESSAGES,
}
