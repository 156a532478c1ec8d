"""Per-key state machines for ``transformWithStateInPandas``.

Each processor keeps a few numbers per key in Spark's state store (RocksDB,
see ``session.use_rocksdb_state``), so state survives restarts through the
query checkpoint.  Within a micro-batch a key's rows arrive in chunks; they
are joined and sorted, then handled with vectorised numpy.  A micro-batch is
capped by the source options (``maxFilesPerTrigger``), which bounds what one
key can bring into one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

# The processors are sent to the Python workers by value, so the workers need
# only PySpark, pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALIZER_STATE = StructType([
    StructField("carry", DoubleType()),
    StructField("previous", DoubleType()),
    StructField("readings", LongType()),
])


def _rows(chunks: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(chunks), ignore_index=True)
    return pdf.sort_values(list(order), kind="mergesort", ignore_index=True)


class TotalizerProcessor(StatefulProcessor):
    """Running total per key across micro-batches, in ``order`` within each batch.

    State is ``(carry, previous, readings)``: the total is the reading plus the
    carried sum of the non-telescoping parts (see ``operators.totals``).
    Emits every input column with ``value`` replaced by the total, plus
    ``reading`` (the raw value) and ``readings`` (the key's count so far).
    """

    def __init__(self, columns: Sequence[str], rule: str = "add_reading",
                 order: Sequence[str] = ("timestamp", "seq"), value: str = "value"):
        if rule not in ("add_reading", "restart"):
            raise ValueError(f"unknown totalizer rule {rule!r}")
        self.columns = list(columns)
        self.rule = rule
        self.order = list(order)
        self.value = value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("totalizer", TOTALIZER_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        v = pdf[self.value].to_numpy(dtype="float64")
        if self.state.exists():
            carry, previous, readings = self.state.get()
        else:
            carry, previous, readings = 0.0, None, 0
        prev = np.empty_like(v)
        prev[1:] = v[:-1]
        has_prev = np.ones(len(v), dtype=bool)
        if previous is None:
            has_prev[0] = False
            prev[0] = 0.0
        else:
            prev[0] = previous
        if self.rule == "add_reading":
            # previous starts at 0, so a negative first reading is a drop too
            step = np.where(v < prev, v, 0.0)
        else:
            step = np.where(has_prev & (v < prev), prev, 0.0)
        running = carry + np.cumsum(step)
        out = pdf[self.columns].copy()
        out["reading"] = v
        out[self.value] = v + running
        out["readings"] = readings + np.arange(1, len(v) + 1, dtype="int64")
        self.state.update((float(running[-1]), float(v[-1]), int(readings + len(v))))
        yield out

    def close(self) -> None:
        pass


IDLE_STATE = StructType([
    StructField("count", DoubleType()),
    StructField("last_ts", LongType()),
    StructField("reported", BooleanType()),
])


class IdleCountProcessor(StatefulProcessor):
    """A running count per key, reported on an event-time timer after ``gap_ms`` of silence.

    The count starts at the first row's value and adds 1 per later row; it is
    never reset.  Each new latest time moves the key's single timer to
    ``last + gap_ms``.  A gap seen between rows inside the data is reported
    at once; a ``reported`` flag keeps a silence from being reported twice.
    Rows behind the watermark never reach the processor.

    No silence fits inside a stretch of ``gap_ms``, so of each stretch only
    its first and last row and their number are held, however many rows a key
    brings.
    """

    def __init__(self, key_name: str = "name", gap_ms: int = 60_000, ts: str = "timestamp",
                 order: Sequence[str] = ("timestamp", "seq"), value: str = "value"):
        self.key_name, self.gap, self.ts, self.order, self.value = key_name, gap_ms, ts, list(order), value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("idle", IDLE_STATE)

    def _frame(self, key, counts, times) -> pd.DataFrame:
        return pd.DataFrame({self.key_name: [key[0]] * len(counts), "count": counts, "report_time": times})

    def _stretches(self, chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
        """Per stretch of ``gap_ms`` with rows, in order: its first row, ``last`` time and number of ``rows``."""
        found = None
        for chunk in chunks:
            part = chunk[list(dict.fromkeys([*self.order, self.ts, self.value]))].assign(last=chunk[self.ts], rows=1)
            part = part if found is None else pd.concat([found, part], ignore_index=True)
            part = part.sort_values(self.order, kind="mergesort")
            stretch = part.groupby(part[self.ts] // self.gap)
            found = stretch.head(1).reset_index(drop=True)
            found["last"], found["rows"] = stretch["last"].max().to_numpy(), stretch["rows"].sum().to_numpy()
        return found

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found = self._stretches(rows)
        first, latest = found[self.ts].to_numpy(dtype="int64"), found["last"].to_numpy(dtype="int64")
        total = np.cumsum(found["rows"].to_numpy(dtype="int64"))
        if self.state.exists():
            count, last, reported = self.state.get()
        else:
            # the first row has no count before it and starts at its own value
            count, last, reported = float(found[self.value].iloc[0]) - 1.0, None, True
        before = count + np.r_[0, total[:-1]]
        # highest time seen before each stretch
        seen = np.empty(len(first), dtype="int64")
        seen[0] = last if last is not None else np.iinfo("int64").min
        seen[1:] = np.maximum(latest[:-1], seen[0])
        silent = seen != np.iinfo("int64").min
        silent[silent] = first[silent] - seen[silent] > self.gap
        if last is not None and reported:
            silent &= seen != last  # that silence was already reported by the timer
        new_count = float(count + total[-1])
        new_last = int(latest[-1]) if last is None else max(int(last), int(latest[-1]))
        if last is None or new_last > last:
            new_reported = False
        else:
            new_reported = bool(reported) and not silent.any()
        if last is not None and new_last != last:
            self.handle.deleteTimer(int(last + self.gap))
        if last is None or new_last != last:
            self.handle.registerTimer(int(new_last + self.gap))
        self.state.update((new_count, new_last, new_reported))
        if silent.any():
            yield self._frame(key, before[silent].tolist(), (seen[silent] + self.gap).tolist())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.state.exists():
            return
        count, last, reported = self.state.get()
        if not reported:
            self.state.update((count, last, True))
            yield self._frame(key, [count], [int(last + self.gap)])

    def close(self) -> None:
        pass


class BalanceProcessor(StatefulProcessor):
    """Opening balance plus the running sum of a key's window deltas, across micro-batches."""

    def __init__(self, columns: Sequence[str], opening: float = 10000.0, order: Sequence[str] = ("window_end",)):
        self.columns, self.opening, self.order = list(columns), float(opening), list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("balance", StructType([StructField("balance", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        start = self.state.get()[0] if self.state.exists() else self.opening
        running = start + np.cumsum(pdf["delta"].to_numpy(dtype="float64"))
        out = pdf[self.columns].copy()
        out["cumulative"] = running
        self.state.update((float(running[-1]),))
        yield out

    def close(self) -> None:
        pass
