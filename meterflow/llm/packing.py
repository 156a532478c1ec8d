"""Packing documents into training sequences of a fixed length.

Each document becomes its token ids and an end id.  Full windows are cut off
long documents first; the rest is placed by the sum-of-squares rule: of all
fill levels with an open window that still has room, and a new window, take
the one that leaves the smallest sum of squared numbers of open windows per
level.  An array of these numbers is the packer's whole view of the past, so
a document costs the same however many came before.

Partitions pack on their own and nothing is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from meterflow.llm.common import slices
from meterflow.llm.encoding import load_encoder

# A piece of a document: its row, the position of its first id, and its ids.
Piece = tuple[int, int, np.ndarray]


class WindowPacker:
    """Sum-of-squares packing of pieces into windows of ``capacity`` ids.

    A window is well filled if it lacks at most a sixteenth.  A fill level
    gathers ``most_per_level`` open windows only if hardly any piece fits them.
    Then a well-filled one is complete as it is, and others are joined and cut.
    """

    def __init__(self, capacity: int, most_per_level: int = 16):
        self.capacity, self.most_per_level = capacity, most_per_level
        self.well_filled = capacity - capacity // 16
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece of at most ``capacity`` ids; yields the windows that are complete."""
        size, full = len(piece[2]), self.capacity
        if size == full:
            yield [piece]
            return
        # Growth of the sum of squares, halved, for each level that a piece can join.
        levels = self.levels
        growth = levels[size + 1:] - levels[1:full - size + 1] + 1.0
        growth[-1] = 0.5 - levels[full - size]  # a full window leaves the array
        growth[levels[1:full - size + 1] == 0] = np.inf
        # The fullest window wins a tie.
        best = len(growth) - int(np.argmin(growth[::-1]))
        if growth[best - 1] <= levels[size] + 0.5:
            window = self._take(best)
        else:
            window, best = [], 0
        window.append(piece)
        yield from self._put(window, best + size)

    def finish(self) -> Iterator[list[Piece]]:
        """The windows still open: well-filled ones as they are, the others joined; only the last may be poorly filled."""
        poor: deque[tuple[int, list[Piece]]] = deque()
        for level in range(self.capacity - 1, 0, -1):
            while self.levels[level]:
                window = self._take(level)
                if level >= self.well_filled:
                    yield window
                else:
                    poor.append((level, window))
        # The fullest takes the emptiest ones that fit whole before any is cut.
        rest = []
        while poor:
            level, window = poor.popleft()
            while poor and level + poor[-1][0] <= self.capacity:
                more, pieces = poor.pop()
                level, window = level + more, window + pieces
            if level >= self.well_filled:
                yield window
            else:
                rest.append(window)
        yield from joined(rest, self.capacity)

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _put(self, window: list[Piece], level: int) -> Iterator[list[Piece]]:
        while self.levels[level] >= self.most_per_level and level < self.well_filled:
            *done, window = joined([window, *(self._take(level) for _ in range(self.most_per_level))], self.capacity)
            yield from done
            level = sum(len(p[2]) for p in window)
        if level == self.capacity or self.levels[level] >= self.most_per_level:
            yield window
        else:
            self.open[level].append(window)
            self.levels[level] += 1


def joined(windows: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """The same ids in full windows, and a last one with the rest."""
    out: list[list[Piece]] = []
    room = 0
    for row, start, ids in (p for window in windows for p in window):
        while len(ids):
            if not room:
                out.append([])
                room = capacity
            out[-1].append((row, start, ids[:room]))
            start, ids, room = start + room, ids[room:], room - len(ids[:room])
    return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, doc_id: str = "doc_id",
                   text: str = "text", most_per_level: int = 16) -> DataFrame:
    """Pieces of all documents, laid out in sequences of ``length`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every
    executor has.  Returns per piece: the document's id, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (ids of the document, with its end id), ``sequence_id`` and
    ``offset`` (position in the sequence, without gaps).

    Each id of each document lies in exactly one piece.  Sequences lack at most
    a sixteenth of ``length``, except for the last one of each partition.  A
    null or empty text is its end id alone; repeated rows and null ids are
    documents of their own; other columns are left out; an empty table gives
    no pieces.
    """
    kind = docs.schema[doc_id].dataType
    schema = StructType([
        StructField("doc_id", kind), StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer).encode
        packer = WindowPacker(length, most_per_level)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        waiting: dict[int, tuple] = {}  # document by row number, while pieces of it may come

        def lay(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                at = 0
                for row, start, ids in window:
                    doc, tokens = waiting[row]
                    rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, sequence, at))
                    at += len(ids)
                sequence += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            types = [first.type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        row, first = 0, None
        for batch in slices(batches, "text"):
            first = batch.column("id")
            for doc, value in zip(first.to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(value or ""), np.uint32(end_id))
                waiting[row] = (doc, len(ids))
                for start in range(0, len(ids), length):
                    lay(packer.add((row, start, ids[start:start + length].copy())))
                row += 1
            if rows:
                yield batch_of(rows)
                rows.clear()
            held = {p[0] for level in packer.open for window in level for p in window}
            waiting = {k: v for k, v in waiting.items() if k in held}
        lay(packer.finish())
        if rows:
            yield batch_of(rows)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(pack, schema)
