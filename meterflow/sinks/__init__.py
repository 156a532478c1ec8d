"""Where results go: console, a callback with open/close hooks, text files, keyed logs."""

from meterflow.sinks.outputs import (
    KeyedLog,
    RowSink,
    console,
    deliver_rows,
    read_snapshot,
    write_lines,
    write_snapshot,
)

__all__ = ["KeyedLog", "RowSink", "console", "deliver_rows", "read_snapshot", "write_lines", "write_snapshot"]
