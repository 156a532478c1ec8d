"""Searching many vectors for many queries, shard by shard.

Vectors are dealt out to shards of a bounded size, and each shard's search
tree is built once and stored.  Queries come in blocks of a bounded size, which
are broadcast to all shards; no vector moves for a query.  Every task hands the
k-th score that a query has reached from shard to shard, and a first round over
a few shards hands it to all others.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import stored
from meterflow.session import run_folder

SHARD_ROWS = 8192
BLOCK_ROWS = 16_384
# One shard of so many is searched before the others, to give them k-th scores to start from.
FIRST_ROUND = 16

NOTHING = -(1 << 62)
NO_ID = (1 << 63) - 1


def matrix(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Rows of ``floor(scale * x)``; vectors shorter than ``width`` end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(column)), sizes), place] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * out)


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.col(vector).isNotNull() & finite


@dataclass
class Vectors:
    """Rows of a shard in the order of their ids, a null id last."""

    x: np.ndarray
    id: np.ndarray
    row: np.ndarray
    label: np.ndarray


@dataclass
class Queries:
    """What a block of queries looks for: scores from ``least`` to ``most``, and never its own ``row``."""

    query: np.ndarray
    x: np.ndarray
    row: np.ndarray
    label: np.ndarray
    least: np.ndarray
    most: np.ndarray


class Best:
    """The ``k`` best rows of each query so far, and the least score that can still change them."""

    def __init__(self, queries: Queries, k: int):
        self.score = np.full((len(queries.query), k), NOTHING)
        self.id, self.row = np.full_like(self.score, NO_ID), np.full_like(self.score, NO_ID)
        self.least = queries.least.copy()

    def offer(self, at: np.ndarray, score: np.ndarray, id: np.ndarray, row: np.ndarray) -> None:
        """Take in candidates, one line of them for each query of ``at``; ``NOTHING`` is none."""
        score, id, row = (np.concatenate([a[at], b], 1) for a, b in ((self.score, score), (self.id, id), (self.row, row)))
        order = np.lexsort((row, id, -score))[:, :self.score.shape[1]]
        self.score[at], self.id[at], self.row[at] = (np.take_along_axis(a, order, 1) for a in (score, id, row))
        self.least[at] = np.maximum(self.least[at], self.score[at, -1])


class Index:
    """Stored search trees of all vectors.

    ``build`` makes a tree of a shard's ``Vectors``.  A tree has a method
    ``search(queries, best, *how)`` that offers candidates to ``best``.
    """

    def __init__(self, rows: DataFrame, build: Callable[[Vectors], Any], scale: float, shard_rows: int = SHARD_ROWS):
        """``rows`` has ``row`` (unique), ``id`` (null last), ``label`` (all long) and ``vector``."""
        n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        self.width, self.shards, self.scale = width or 0, -(-n // shard_rows) or 1, scale
        width = self.width

        def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = [*batches]
            if sum(b.num_rows for b in table):
                table = pa.Table.from_batches(table).sort_by([("id", "ascending"), ("row", "ascending")])
                numbers = (table.column(c).fill_null(NO_ID).to_numpy() for c in ("id", "row", "label"))
                tree = pickle.dumps(build(Vectors(matrix(table.column("vector"), width, scale), *numbers)))
                yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([tree], pa.binary())], ["shard", "tree"])

        dealt = rows.select("id", "row", "label", "vector").repartition(self.shards)
        self.trees = stored(dealt.mapInArrow(plant, "shard int, tree binary"), "vector-shards")

    def search(self, queries: DataFrame, k: int, how: tuple = (), block_rows: int = BLOCK_ROWS) -> DataFrame:
        """The ``k`` best rows of each query: ``query``, ``rank`` (from 1), ``id``, ``row`` and ``score``.

        ``queries`` has ``query`` (unique), ``row`` (its own, never found),
        ``label`` (all long), ``vector``, ``least`` and ``most`` (double).
        ``how`` goes to the trees.  Ties go to the smaller id, a null id last.
        """
        spark = queries.sparkSession
        blocks = -(-queries.count() // block_rows)
        block = F.pmod(F.xxhash64("query"), F.lit(max(1, blocks))).cast("int")
        queries = stored(queries.withColumn("block", block).repartition("block"), "query-blocks")
        folder = run_folder(spark, "found-vectors")
        schema = "query long, score long, id long, row long"
        first = -(-self.shards // FIRST_ROUND)
        rounds = [F.col("shard") < first, F.col("shard") >= first][:1 + (self.shards > first)]
        for b in range(blocks):
            table = queries.filter(F.col("block") == b).toArrow()
            asked = Queries(table.column("query").to_numpy(), matrix(table.column("vector"), self.width, self.scale),
                            *(table.column(c).to_numpy() for c in ("row", "label", "least", "most")))
            for i, among in enumerate(rounds):
                path = f"{folder}/block={b}/round={i}"
                self._search(self.trees.filter(among), asked, k, how, schema).write.parquet(path)
                if among is not rounds[-1]:
                    reached = best_rows(spark.read.schema(schema).parquet(path), k).filter(F.col("rank") == k).select("query", "score").toArrow()
                    place = np.argsort(asked.query)
                    place = place[np.searchsorted(asked.query, reached.column("query").to_numpy(), sorter=place)]
                    least = asked.least.copy()
                    least[place] = np.maximum(least[place], reached.column("score").to_numpy())
                    asked.least = least
        found = spark.read.schema(schema).parquet(f"{folder}/*/*") if blocks else spark.createDataFrame([], schema)
        return best_rows(found, k)

    @staticmethod
    def _search(trees: DataFrame, asked: Queries, k: int, how: tuple, schema: str) -> DataFrame:
        known = trees.sparkSession.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = known.value
            best = Best(queries, k)
            for batch in batches:
                for tree in batch.column("tree"):
                    pickle.loads(tree.as_buffer()).search(queries, best, *how)
            at, place = np.nonzero(best.score > NOTHING)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (queries.query[at], *(c[at, place] for c in (best.score, best.id, best.row)))],
                                             ["query", "score", "id", "row"])

        return trees.select("tree").mapInArrow(search, schema)


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all tasks' finds, ranked."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query", "rank", F.when(F.col("id") < NO_ID, F.col("id")).alias("id"), "row", "score")
