"""Removing passages that repeat within and across documents.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier, in a document of smaller id or further up in the same one.

Every such string is sent to the task that its least 16-byte hash names, so
equal strings meet, and neighbouring strings, which mostly share that hash,
travel together as one segment.  Equal segments collapse before and after the
shuffle.  Segments that are only partly equal are sorted by suffix, and equal
strings are neighbours with a common prefix of ``length`` or more.

Around the edges of a passage that very many documents share, one hash has
a different segment in each of them.  Such hashes are found in a small share
of the documents beforehand, and their strings travel one by one, each to the
task that its whole content names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from meterflow.llm.common import in_bitmap, key_bitmap, key_filter, mix64, return_memory, slices, stored, text_mark, utf8_buffer
from meterflow.llm.suffixes import eight_bytes, equal_neighbours, suffix_order

LENGTH = 100
GRAM = 16
# Text bytes per task of the search; its segments take three to four times as much.
ROUTE_BYTES = 3 << 19
# Text bytes after which a scanning task sends its segments.
SEND_BYTES = 5 << 20
# Text bytes that are hashed at once; their numbers stay in a processor's cache.
SLICE_BYTES = 1 << 17
# Different segments of one anchor that a task may get; beyond about so many they are split into strings.
MOST_VARIANTS = 100_000
# So many of them are expected among the documents looked at beforehand, and half as many count.
VARIANTS_SEEN = 10

_VALUE = mix64(np.arange(901, 1157, dtype=np.uint64))
_BASE = 0x9E6C63D0676A9A99
_PLACE_BITS = 28

SEGMENT = ["anchor", "doc", "mark", "start", "strings", "text"]
# As sent: an anchor needs few bits once a task is chosen.
SENT = pa.schema(list(zip(SEGMENT, (pa.uint32(), pa.int64(), pa.int64(), pa.uint32(), pa.uint32(), pa.binary()))))
# Smaller parcels are left to the shuffle, which compresses many together.
LEAST_COMPRESSED = 1024


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, by joining hashes of 1, 2, 4, ... bytes."""
    def joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
        n = len(right) - size
        return left[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + right[size:]

    h = _VALUE[data]
    for size in (1, 2, 4, 8):
        h = joined(h, h, size)
    return h


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For the string of ``length`` bytes at each position, its least gram hash and where that stands, as one number."""
    place = np.arange(len(data) - GRAM + 1, dtype=np.uint64) & np.uint64((1 << _PLACE_BITS) - 1)
    low = gram_hashes(data) >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | place
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def segments(batch: pa.RecordBatch, length: int) -> pa.Table:
    """All strings of ``length`` bytes in a batch of texts, neighbours with one anchor as one segment."""
    data, offsets = utf8_buffer(batch.column("text"))
    if len(data) < length:
        return pa.table([pa.array([], t) for t in (pa.uint64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())], SEGMENT)
    low = anchors(data, length)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:len(low)] == row[length - 1:]
    first = inside & np.r_[True, (low[1:] != low[:-1]) | ~inside[:-1]]
    start = np.flatnonzero(first)
    strings = np.add.reduceat(inside, start) if len(start) else start
    whole = data.tobytes()
    text = pa.array([whole[a:b] for a, b in zip(start.tolist(), (start + strings + length - 1).tolist())], pa.binary())
    doc = row[start]
    return pa.table([low[start] >> np.uint64(_PLACE_BITS), batch.column("doc").take(pa.array(doc)),
                     batch.column("mark").take(pa.array(doc)), start - offsets[doc], strings, text], SEGMENT)


def crowded_anchors(rows: DataFrame, length: int, most_variants: int) -> np.ndarray:
    """A bitmap of the anchors with about ``most_variants`` different segments or more.

    It is judged from a share of ``rows`` and only decides how strings travel.
    """
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            table = segments(batch, length).select(["anchor", "text"])
            yield from table.set_column(0, "anchor", table.column("anchor").cast(pa.int64())).to_batches()

    seen = rows.sample(min(1.0, VARIANTS_SEEN / most_variants), seed=1).mapInArrow(anchored, "anchor long, text binary")
    variants = seen.select("anchor", F.xxhash64("text").alias("variant")).distinct().groupBy("anchor").count()
    return key_bitmap(variants.filter(F.col("count") >= VARIANTS_SEEN // 2), "anchor")


def split_crowded(table: pa.Table, crowded: np.ndarray, length: int) -> pa.Table:
    """Segments with those of ``crowded`` anchors cut into single strings, each with a hash of its own as anchor."""
    split = in_bitmap(crowded, table.column("anchor").to_numpy().astype(np.int64))
    if not split.any():
        return table
    part = table.filter(pa.array(split)).combine_chunks()
    _, doc, mark, start, strings = numbered(part)
    of = np.repeat(np.arange(len(part)), strings)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
    sizes = strings + length - 1
    data = np.frombuffer(b"".join(part.column("text").to_pylist()), np.uint8)
    at = (np.cumsum(sizes) - sizes)[of] + inside
    text = np.empty((len(of), length), np.uint8)
    content = np.zeros(len(of), np.uint64)
    for i in range(length):
        text[:, i] = data[at + i]
        content = content * np.uint64(_BASE) + _VALUE[text[:, i]]
    ends = np.arange(0, text.size + 1, length, dtype=np.int64)
    text = pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(ends), pa.py_buffer(text)])
    single = pa.table([mix64(content) >> np.uint64(_PLACE_BITS), doc[of], mark[of], start[of] + inside,
                       np.ones(len(of), np.int64), text.cast(pa.binary())], SEGMENT)
    return pa.concat_tables([table.filter(pa.array(~split)), single.cast(table.schema)])


def joined_neighbours(table: pa.Table) -> pa.Table:
    """Segments without text, those that follow one another in a document as one."""
    _, doc, mark, start, strings = numbered(table)
    follows = (doc[1:] == doc[:-1]) & (mark[1:] == mark[:-1]) & (start[1:] == start[:-1] + strings[:-1])
    head = np.flatnonzero(np.r_[True, ~follows])
    out = table.take(pa.array(head))
    return out.set_column(4, "strings", pa.array(np.add.reduceat(strings, head)))


def numbered(table: pa.Table) -> list[np.ndarray]:
    anchor, doc, mark, start, strings = (table.column(c).to_numpy() for c in SEGMENT[:5])
    return [anchor, doc, mark, start.astype(np.int64), strings.astype(np.int64)]


def occur_again(keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def later_copies(table: pa.Table) -> np.ndarray:
    """Which segments have an equal one at an earlier place."""
    # Equal segments have equal anchors, and most anchors stand once.
    shared = occur_again(table.column("anchor").to_numpy())
    table = table.filter(pa.array(shared))
    code = table.column("text").combine_chunks().dictionary_encode()
    code = (code.combine_chunks() if isinstance(code, pa.ChunkedArray) else code).indices.to_numpy()
    _, doc, mark, start, _ = numbered(table)
    order = np.lexsort((start, mark, doc, code))
    code, doc, mark, start = code[order], doc[order], mark[order], start[order]
    head = np.flatnonzero(np.r_[True, code[1:] != code[:-1]]) if len(code) else np.zeros(0, int)
    at = np.repeat(head, np.diff(np.r_[head, len(code)]))
    out = np.zeros(len(shared), bool)
    out[np.flatnonzero(shared)[order]] = (doc != doc[at]) | (mark != mark[at]) | (start != start[at])
    return out


def repeated_strings(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of distinct segments that also stand at an earlier place: segment number and position in it."""
    anchor, doc, mark, start, strings = numbered(table)
    use = np.flatnonzero(occur_again(anchor))
    if not len(use):
        return use, use
    strings = strings[use]
    text = b"\0".join(table.column("text").take(pa.array(use)).to_pylist()) + b"\0"
    text = np.frombuffer(text, np.uint8)
    ends = np.cumsum(strings + length) - 1
    eight = eight_bytes(text)
    order = suffix_order(text, ends, length, ends - length + 1, eight)
    full = np.repeat(np.tile([True, False], len(use)), np.c_[strings, np.full(len(use), length)].ravel())
    order = order[full[order]]
    same = equal_neighbours(order, eight, length)
    # Most strings stand once; only the others need their places.
    shared = same | np.r_[same[1:], False]
    order, group = order[shared], np.cumsum(~same)[shared]
    part = np.searchsorted(ends, order)
    inside = order - (ends - strings - length + 1)[part]
    place = start[use][part] + inside
    by = np.lexsort((place, mark[use][part], doc[use][part], group))
    again = by[np.r_[False, group[by][1:] == group[by][:-1]]] if len(by) else by
    return use[part[again]], inside[again]


def find_repeats(table: pa.Table, length: int) -> pa.Table:
    """Places of strings that also start earlier: ``doc``, ``mark``, ``start`` and ``end`` of neighbouring ones."""
    known = table.column("strings").to_numpy() > 0
    known &= np.array(pc.equal(pc.binary_length(table.column("text")), 0))
    fresh = table.filter(pa.array(~known))
    copies = later_copies(fresh)
    whole = pa.concat_tables([table.filter(pa.array(known)), fresh.filter(pa.array(copies))])
    fresh = fresh.filter(pa.array(~copies))
    number, inside = repeated_strings(fresh, length)
    order = np.lexsort((inside, number))
    number, inside = number[order], inside[order]
    head = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (inside[1:] != inside[:-1] + 1)]) if len(number) else number
    count = np.diff(np.r_[head, len(number)]) if len(number) else number
    _, doc, mark, start, _ = numbered(fresh)
    of = number[head]
    parts = [(doc[of], mark[of], start[of] + inside[head], start[of] + inside[head] + count)]
    _, doc, mark, start, strings = numbered(whole)
    parts.append((doc, mark, start, start + strings))
    doc, mark, start, end = (np.concatenate(c) for c in zip(*parts))
    return pa.table([doc.astype(np.int64), mark.astype(np.int64), start.astype(np.int64), end.astype(np.int64)],
                    ["doc", "mark", "start", "end"])


def packed(table: pa.Table, starts: np.ndarray) -> list[bytes]:
    """The rows of a table of ``SENT`` from each of ``starts`` to the next as bytes, with next to nothing but their values.

    Most parcels of a large corpus hold few rows.
    """
    text, ends = utf8_buffer(table.column("text").combine_chunks())
    columns = [*(table.column(c).to_numpy() for c in SEGMENT[:5]), np.diff(ends).astype(np.uint32)]
    codec, parcels = pa.Codec("zstd", 3), []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(table)]):
        body = b"".join([*(c[a:b] for c in columns), text[ends[a]:ends[b]]])
        head = np.array([b - a, len(body)], np.uint32).tobytes()
        parcels.append(head + (codec.compress(body, asbytes=True) if len(body) >= LEAST_COMPRESSED else body))
    return parcels


def unpacked(parcels: list[bytes]) -> pa.Table:
    """The rows of all ``parcels`` as one table."""
    parts = []
    for parcel in parcels:
        rows, size = np.frombuffer(parcel, np.uint32, 2).tolist()
        body, at = pa.decompress(parcel[8:], size, "zstd", asbytes=True) if size >= LEAST_COMPRESSED else parcel[8:], 0
        parts.append([])
        for kind in (np.uint32, np.int64, np.int64, np.uint32, np.uint32, np.uint32):
            parts[-1].append(np.frombuffer(body, kind, rows, at))
            at += parts[-1][-1].nbytes
        parts[-1].append(np.frombuffer(body, np.uint8, offset=at))
    *columns, sizes, text = map(np.concatenate, zip(*parts))
    ends = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    text = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(text)])
    return pa.table([*map(pa.array, columns), text], SEGMENT)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   route_bytes: int = ROUTE_BYTES, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """Texts as UTF-8 bytes without their repeated strings.

    Returns per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed) and ``kept`` (the bytes left, joined).  Matches never
    cross documents and are judged on the whole input, not on what is left.
    Ids are integers; a null id comes last, and rows that share an id, however
    many, are ordered by a 64-bit hash of their text.  Rows that repeat id and text count as
    one and lose the same bytes.  A null text is empty; other columns are left
    out.
    """
    last = (1 << 63) - 1
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(last))
    # Only rows that share an id need a mark; as others have none, it takes no room.
    shared = docs.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    mark = F.when(key_filter(shared, "key")(key), text_mark(F.col(text))).otherwise(0).cast("long").alias("mark")
    rows = docs.select(key.alias("doc"), mark, F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    routes = max(1, -(-total // route_bytes))
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_anchors(rows, length, most_variants))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(tables: list[pa.Table]) -> pa.RecordBatch:
            table = pa.concat_tables(tables).combine_chunks()
            # A segment that stands earlier in these texts is repeated, whatever others hold, and any task may report it.
            again = later_copies(table)
            known = table.filter(pa.array(again))
            route = table.column("anchor").to_numpy() % np.uint64(routes)
            order = np.flatnonzero(~again)
            order = order[np.argsort(route[order], kind="stable")]
            table = table.take(pa.array(order))
            anchor = table.column("anchor").to_numpy() // np.uint64(routes) % np.uint64(1 << 24)
            found, at = np.unique(route[order], return_index=True)
            blobs = packed(table.set_column(0, "anchor", pa.array(anchor)).cast(SENT), at)
            if len(known):
                any_route = mix64(known.column("doc").to_numpy()[:1].astype(np.uint64)) % np.uint64(routes)
                known = joined_neighbours(known.set_column(0, "anchor", pa.array(np.zeros(len(known), np.uint64)))
                                          .set_column(5, "text", pa.array([b""] * len(known), pa.binary())))
                found, blobs = np.r_[found, any_route], [*blobs, *packed(known.cast(SENT), np.zeros(1, int))]
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(blobs, pa.binary())], ["route", "segments"])

        tables: list[pa.Table] = []
        size = 0
        for batch in slices(batches, "text", SLICE_BYTES):
            tables.append(split_crowded(segments(batch, length), crowded.value, length))
            size += tables[-1].nbytes
            if size > 4 * SEND_BYTES:
                yield flush(tables)
                tables, size = [], 0
                return_memory()
        if sum(map(len, tables)):
            yield flush(tables)
        del tables
        return_memory()

    def search(group: pa.Table) -> pa.Table:
        found = find_repeats(unpacked(group.column("segments").to_pylist()), length)
        return_memory()
        return found

    sent = rows.mapInArrow(send, StructType([StructField("route", IntegerType()), StructField("segments", BinaryType())]))
    places = StructType([StructField(c, LongType()) for c in ("doc", "mark", "start", "end")])
    found = sent.groupBy("route").applyInArrow(search, places)
    spans = stored(found.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8_buffer(batch.column("text"))
            spans = batch.column("spans")
            removed, stretches, kept = [], [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                change = np.zeros(b - a + 1, np.int32)
                if spans[i].is_valid:
                    pairs = spans[i].values
                    np.add.at(change, pairs.field(0).to_numpy(), 1)
                    np.add.at(change, pairs.field(1).to_numpy() + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed.append(int(gone.sum()))
                stretches.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64()),
                 pa.array(kept, pa.binary())], out.names)

    out = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                      StructField("kept", BinaryType())])
    whole = docs.select(F.col(doc_id).alias("id"), key.alias("doc"), mark, F.col(text).alias("text"))
    may_repeat = key_filter(spans.select(F.xxhash64("doc", "mark").alias("key")), "key")(F.xxhash64("doc", "mark"))
    touched = whole.filter(may_repeat).join(spans, ["doc", "mark"], "left").select("id", "text", "spans")
    rest = whole.filter(~may_repeat).select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return touched.union(rest).mapInArrow(cut, out)
