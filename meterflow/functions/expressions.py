"""Column expressions for time, validity, text lines and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is an ASCII letter, a digit or the underscore; every other
# character (accented letters, CJK, emoji, punctuation, space) separates words.
WORD_RUN = "[A-Za-z0-9_]+"
STARTS_WITH_NON_WORD = "^[^A-Za-z0-9_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms) -> Column:
    """Epoch milliseconds (long) as a UTC ``timestamp``."""
    return F.timestamp_millis(_col(ms))


def window_end_ms(window="window") -> Column:
    """End of a ``window`` struct in epoch milliseconds."""
    return F.unix_millis(_col(window).getField("end"))


def utc_day(ms) -> Column:
    """UTC calendar day of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def utc_hour_start(ms) -> Column:
    """Start of the UTC clock hour of epoch milliseconds, as a timestamp."""
    c = _col(ms)
    return F.timestamp_millis(c - F.pmod(c, F.lit(3_600_000)))


def is_usable(value="value", ts="timestamp") -> Column:
    """True when a reading has an event time and a number to work with.

    A null time cannot be placed in any window or order, and one NaN would
    spoil every running total after it, so such rows are left out.
    """
    v = _col(value)
    return _col(ts).isNotNull() & v.isNotNull() & ~F.isnan(v)


def reading_line(name="name", value="value", ts="timestamp") -> Column:
    """``name:value:timestamp`` with the value spelled so it parses back exactly.

    Spark writes a double with the shortest digits that read back to the same
    double, so the text round-trips; the time is integer milliseconds.
    """
    return F.concat(_col(name), F.lit(":"), _col(value).cast("string"), F.lit(":"), _col(ts).cast("string"))


def tokens(line="value") -> Column:
    """Lower-cased tokens of a line, as an array, in order.

    The tokens are the maximal runs of word characters.  Like Java's
    ``split("\\\\W+")``, a line that is empty, or that starts with a non-word
    character and still holds a word, also yields one empty token in front;
    a line of only non-word characters yields nothing.
    """
    low = F.lower(_col(line))
    runs = F.regexp_extract_all(low, F.lit(WORD_RUN), 0)
    lead_empty = (low == F.lit("")) | (low.rlike(STARTS_WITH_NON_WORD) & (F.size(runs) > 0))
    return F.when(low.isNull(), F.array().cast("array<string>")).when(
        lead_empty, F.concat(F.array(F.lit("")), runs)
    ).otherwise(runs)


def words(line="value") -> Column:
    """Non-empty lower-cased tokens of a line, as an array."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(WORD_RUN), 0)
