"""Column expressions shared by the operators; all run inside the JVM."""

from meterflow.functions.expressions import (
    event_time,
    is_usable,
    reading_line,
    tokens,
    utc_day,
    utc_hour_start,
    window_end_ms,
    words,
)

__all__ = ["event_time", "is_usable", "reading_line", "tokens", "utc_day", "utc_hour_start", "window_end_ms", "words"]
