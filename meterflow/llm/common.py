"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from meterflow.session import run_folder

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage at a table that survives lost executors, is computed
    once however often it is read, and tells Spark its true size, so that a
    join broadcasts it only when it is small.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most_bytes`` per piece.

    A single longer value stays whole in a piece of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most_bytes
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else []
        for a, b in zip(starts, [*starts[1:], len(group)]):
            yield batch.slice(a, b - a)


def return_memory() -> None:
    """Give freed memory back to the system, as a Python worker lives on and its neighbours need room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, joined, and the offsets of its values; a null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    at, n = column.offset, len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1 + at)[at:]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def learns_from(doc_id: Column) -> Column:
    """Whether models may learn from a row: crc32 of its id as text, modulo 3, is not 1.

    A row without an id is never learned from.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept for measuring models: crc32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def text_mark(text: Column) -> Column:
    """A 64-bit mark that, with a row's id, tells rows of a table apart."""
    return F.xxhash64(text)


def keep_rows(docs: DataFrame, found: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows of ``docs`` that ``found`` keeps, with all their columns.

    ``found`` has ``doc_id``, ``mark`` (``text_mark``) and ``kept`` for each
    row of ``docs``.  Of rows that repeat id and text, one stays if any is
    kept.
    """
    each = found.groupBy(F.col("doc_id").alias("id"), "mark").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    each = stored(each.filter("not kept or copies > 1"), "rows-out")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.col(doc_id).alias("doc_id"), text_mark(F.col(text)).alias("text_mark"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_mark") == F.col("mark"))
    kept = rows.join(each, same, "left_anti").select("document")
    repeated = each.filter("kept")
    if not repeated.isEmpty():
        one = rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_mark"]).select("document")
        kept = kept.union(one)
    return kept.select("document.*")


def key_bitmap(keys: DataFrame, key: str, bits: int = 1 << 25) -> np.ndarray:
    """One bit per remainder of ``keys[key]`` (long) by ``bits``, in bytes; its size does not grow with the keys."""
    place = F.pmod(F.col(key), F.lit(bits))
    pages = (keys.select(F.shiftright(place, 15).alias("page"), (place % 32768).alias("place"))
             .groupBy("page").agg(F.bitmap_construct_agg("place").alias("bitmap")).collect())
    table = np.zeros((max(1, bits >> 15), 4096), np.uint8)
    for page in pages:
        table[page.page] = np.frombuffer(page.bitmap, np.uint8)
    return table.ravel()


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` a ``key_bitmap`` may hold: all that it was made of, and few others."""
    at = keys % (8 * len(bitmap))
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def key_filter(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test that every value of ``keys[key]`` (long) passes, and of other values the fewer the fewer keys there are.

    It spares rows without a partner the shuffle of a join.  What is broadcast
    is a ``key_bitmap``, so it has a fixed size.
    """
    known = keys.sparkSession.sparkContext.broadcast(key_bitmap(keys, key))

    @F.arrow_udf(BooleanType())
    def among(column: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(known.value, column.to_numpy(zero_copy_only=False)))

    return among
