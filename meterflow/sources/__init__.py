"""Typed readers for the raw tables, batch and stream, and the message parser."""

from meterflow.sources.tables import (
    read_counter_readings,
    read_line_stream,
    read_lines,
    read_meter_readings,
    read_reading_messages,
    read_readings,
    read_sensor_readings,
    read_table,
    read_text_lines,
    table_path,
)

__all__ = [
    "read_counter_readings",
    "read_line_stream",
    "read_lines",
    "read_meter_readings",
    "read_reading_messages",
    "read_readings",
    "read_sensor_readings",
    "read_table",
    "read_text_lines",
    "table_path",
]
