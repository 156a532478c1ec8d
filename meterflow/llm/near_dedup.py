"""Near-duplicate documents by b-bit MinHash.

Each text's shingle set gets minima of many hash functions.  Bands of minima
bring similar sets into common buckets; of each minimum only the low bits are
kept, packed into a few longs, and counting equal ones estimates the
similarity of a candidate pair once chance agreement is taken out.  Pairs that
may reach the threshold are confirmed on their full sets.

Documents with equal sets are one node.  Buckets are never expanded into all
their pairs: their members are compared with one hub each, and members that
this joins need no comparison among themselves.  What stays apart inside a
bucket is compared in full, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from meterflow.llm.common import keep_rows, key_filter, mix64, slices, stored, text_mark, utf8_buffer
from meterflow.llm.shingles import shingle_sets

SIMILARITY = 0.75
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
BITS = 2
PER_LONG = 64 // BITS
LONGS = HASHES // PER_LONG
ONES = int("01" * PER_LONG, 2)

_FACTORS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
_SHIFTS = np.arange(PER_LONG, dtype=np.uint64) * np.uint64(BITS)


def least_matches(similarity: float, spread: float = 4.0) -> int:
    """Equal b-bit minima that a pair of this similarity has at least, but for ``spread`` standard deviations."""
    chance = 1 / (1 << BITS)
    equal = similarity + (1 - similarity) * chance
    return int(HASHES * equal - spread * np.sqrt(HASHES * equal * (1 - equal)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[at:at + 2048] * _FACTORS[:, None]).min(1), out=low)
    return mix64(low)


def sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document: ``n_shingles``, ``set_hash`` (128 bits), ``bands`` and ``bits`` (the packed signature)."""
    schema = StructType([
        StructField("doc_id", docs.schema[doc_id].dataType), StructField("mark", LongType()),
        StructField("n_shingles", LongType()), StructField("set_hash", BinaryType()),
        StructField("bands", ArrayType(LongType())), StructField("bits", ArrayType(LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = shingle_sets(*utf8_buffer(batch.column("text")))
            low = np.array([minima(s) for s in sets]).reshape(-1, HASHES)
            bands = low.reshape(-1, BANDS, ROWS) * np.arange(1, 2 * HASHES, 2, dtype=np.uint64).reshape(BANDS, ROWS)
            bands = mix64(bands.sum(2, dtype=np.uint64)).view(np.int64)
            bits = (low & np.uint64((1 << BITS) - 1)).reshape(-1, LONGS, PER_LONG) << _SHIFTS
            bits = np.bitwise_or.reduce(bits, 2).view(np.int64)
            whole = [np.array([s.sum(dtype=np.uint64), mix64(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(whole, pa.binary()), *(pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel()) for x in (bands, bits))],
                schema.names)

    columns = F.col(doc_id).alias("id"), text_mark(F.col(text)).alias("mark"), F.col(text).alias("text")
    return docs.select(*columns).mapInArrow(sketch, schema)


def may_link(a: str, b: str, similarity: float) -> Column:
    """Whether sizes and b-bit signatures of two nodes leave room for ``similarity``."""
    differing = []
    for i in range(LONGS):
        x = F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(ONES))
        differing.append(F.bit_count(x))
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    near = F.least(*sizes) >= F.greatest(*sizes) * F.lit(similarity)
    return near & (reduce(Column.__add__, differing) <= HASHES - least_matches(similarity))


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets reach ``similarity``."""
    percent = round(100 * similarity)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 1 << 20):
            one, two = (shingle_sets(*utf8_buffer(batch.column(c))) for c in ("text_a", "text_b"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two)])
            total = np.array([len(x) + len(y) for x, y in zip(one, two)]) - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * total))

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def shingle_numbers(texts: DataFrame) -> DataFrame:
    """Each node's distinct shingles as 32-bit numbers."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = [np.unique((s >> np.uint64(32)).astype(np.uint32)).view(np.int32) for s in shingle_sets(*utf8_buffer(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int32()))], ["node", "shingles"])

    return texts.mapInArrow(number, "node long, shingles array<int>")


def must_link(a: str, b: str, similarity: float) -> Column:
    """Whether the common shingles of two nodes may reach ``similarity``.

    Different shingles may have one number, the more the larger both sets are;
    eight times as many common ones as that hides on average may be missing.
    """
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    hidden = 2 + sizes[0].cast("double") * sizes[1] / (1 << 30)
    both = F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles")) + hidden
    return 100 * both >= round(100 * similarity) * (sizes[0] + sizes[1] - both)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each linked ``node`` with its ``root``, the least node it reaches.

    Each round joins every node to its least neighbour's least neighbour and
    drops the links that this closes, until none is left.
    """
    links = stored(links.distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = stored(nodes.withColumn("root", F.col("node")), "roots")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("to"))
        least = stored(least.select("a", F.least("a", "to").alias("to")), "least-neighbours")
        jump = least.join(least.select(F.col("a").alias("to"), F.col("to").alias("next")), "to").select("a", "next")
        jump = stored(jump, "jumps")
        roots = stored(roots.join(jump.withColumnRenamed("a", "root"), "root", "left")
                       .select("node", F.coalesce("next", "root").alias("root")), "roots")
        other = jump.select(F.col("a").alias("b"), F.col("next").alias("next_b"))
        links = stored(links.join(jump, "a").join(other, "b").filter("next != next_b")
                       .select(F.col("next").alias("a"), F.col("next_b").alias("b")).distinct(), "links")
    return roots


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``near_duplicates`` with each row's ``mark``, which tells apart rows that share an id."""
    found = stored(sketches(docs, doc_id, text), "sketches")
    filled = found.filter("n_shingles > 0")
    sets = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                                          F.first("bands").alias("bands"), F.first("bits").alias("bits"),
                                          F.min(F.struct("doc_id", "mark")).alias("example"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    # Two sets of which one has under three shingles are equal or too different.
    uses = sets.filter("n_shingles > 2").select("node", F.explode("bands").alias("bucket"))
    shared = uses.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("hub"), F.max("node").alias("other_hub"))
    members = stored(uses.join(shared.filter("n > 1").drop("n"), "bucket"), "bucket-members")
    signs = stored(sets.join(members.select("node").distinct(), "node", "left_semi").select("node", "n_shingles", "bits", "example"), "signatures")
    rows = docs.select(F.col(doc_id).alias("id"), text_mark(F.col(text)).alias("mark"), F.col(text).alias("text"))
    rows = rows.filter(key_filter(signs.select("example.mark"), "mark")(F.col("mark")))
    same = rows["id"].eqNullSafe(F.col("example.doc_id")) & (rows["mark"] == F.col("example.mark"))
    texts = stored(rows.join(signs, same).select("node", "text").dropDuplicates(["node"]), "candidate-texts")
    signs = signs.drop("example")

    def links_to(hub: str, apart: DataFrame) -> DataFrame:
        """Each member's link to the most similar of its hubs, where confirmed."""
        pairs = apart.filter(F.col("node") != F.col(hub)).select(F.col("node").alias("a"), F.col(hub).alias("b")).distinct()
        pairs = pairs.join(signs.alias("x"), F.col("a") == F.col("x.node")).join(signs.alias("y"), F.col("b") == F.col("y.node"))
        return confirmed(stored(pairs.filter(may_link("x", "y", similarity)).select("a", "b"), "hub-pairs"), texts, similarity)

    def apart_in(roots: DataFrame) -> DataFrame:
        """Members of the buckets that hold more than one component."""
        known = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        open_ = known.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
        return known.join(open_.select("bucket"), "bucket", "left_semi")

    links = stored(links_to("hub", members), "links")
    apart = stored(apart_in(components(links)), "open-buckets")
    links = stored(links.union(links_to("other_hub", apart)), "links")
    apart = stored(apart_in(components(links)), "open-buckets")

    # Compare what is still apart: members outside a bucket's largest component with all of the others.
    # The join itself counts common shingles, so that only links come out of it.
    sizes = apart.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("top")).select("bucket", F.col("top.root").alias("top"))
    open_nodes = apart.select("node").distinct()
    numbers = shingle_numbers(texts.join(open_nodes, "node", "left_semi"))
    signed = apart.select("bucket", "node", "root").join(stored(signs.join(numbers, "node"), "open-signatures"), "node")
    minor = signed.join(largest, "bucket").filter("root != top")
    pairs = minor.alias("x").join(signed.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root"))
                                  & may_link("x", "y", similarity) & must_link("x", "y", similarity))
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    roots = components(links.union(confirmed(stored(pairs, "open-pairs"), texts, similarity)))

    classes = sets.join(roots, "node", "left").select("set_hash", "first_id", F.coalesce("root", "node").alias("root"))
    first = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(classes.join(first, "root").select("set_hash", "component_id"), "classes")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.join(classes, "set_hash", "left").select("doc_id", "n_shingles", component.alias("component_id"), "mark").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Groups of documents that links of ``similarity`` or more connect.

    Similarity is the share of common shingles among all shingles of two
    documents.  Returns per document ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id it reaches, its own included) and
    ``kept`` (whether that is its own).  A null text, or one without words,
    links with nothing.  Rows that repeat an id count as one document; a null
    id is never the smallest of a group.  Other columns are left out.
    """
    return near_groups(docs, doc_id, text, similarity).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the document of smallest id of each group of near duplicates, with all columns.

    Documents without words resemble nothing and stay.
    """
    return keep_rows(docs, near_groups(docs, doc_id, text, similarity), doc_id, text)
