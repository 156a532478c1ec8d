"""A quality classifier for documents.

Each text is reduced to a few statistics: its length, its words, its mix of
characters and its repetition.  Random Fourier features of these approximate
a Gaussian kernel, so a linear fit on them separates what no single statistic
does.  The normal equations are sums over rows: every partition adds up its
own, and the driver solves one small system.  Isotonic calibration then turns
ridge scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from meterflow.llm.common import learns_from, stored, utf8_buffer
from meterflow.llm.shingles import IS_SPACE, word_hashes

FEATURES = 256
BINS = 2048
# Bytes of text that are counted at once.
PIECE_BYTES = 1 << 20

# Groups of characters whose shares describe a text.
GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "|", "#$%&*+=<>^~_@\\/",
          "\"'()[]{}-`", "\n", " \t\r\v\f"]
_GROUP = np.full(256, len(GROUPS), np.int64)
for _i, _chars in enumerate(GROUPS):
    _GROUP[np.frombuffer(_chars.encode(), np.uint8)] = _i


def pieces(data: np.ndarray, offsets: np.ndarray, most: int = PIECE_BYTES) -> np.ndarray:
    """The borders of all texts, and of pieces of about ``most`` bytes in longer ones, cut at white space where there is some near."""
    cuts = []
    for i in np.flatnonzero(np.diff(offsets) > most):
        for at in range(offsets[i] + most, offsets[i + 1], most):
            near = np.flatnonzero(IS_SPACE[data[at:min(at + 1024, offsets[i + 1])]])
            cuts.append(at + near[0] if len(near) else at)
    return np.unique(np.r_[offsets, np.array(cuts, np.int64)])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros.

    Long texts are counted piece by piece, so memory hardly grows with them.
    """
    data, offsets = utf8_buffer(column)
    size = np.diff(offsets)
    n = len(GROUPS) + 1
    counts = np.zeros((len(size), n + 2))  # characters by group, white space, words that end with a sign
    words: list[list[np.ndarray]] = [[] for _ in size]
    borders = pieces(data, offsets)
    block = (borders[:-1] // PIECE_BYTES) if len(borders) > 1 else borders[:0]
    for first, last in zip(np.flatnonzero(np.r_[True, block[1:] != block[:-1]][:len(block)]),
                           np.flatnonzero(np.r_[block[1:] != block[:-1], True][:len(block)]) + 1):
        ends = borders[first:last + 1]
        part = data[ends[0]:ends[-1]]
        texts = np.searchsorted(offsets, ends[:-1], "right") - 1
        piece = np.repeat(np.arange(len(texts)), np.diff(ends))
        space, group = IS_SPACE[part], _GROUP[part]
        closes = ~space & np.r_[space[1:], True]
        closes[ends[1:] - ends[0] - 1] = ~space[ends[1:] - ends[0] - 1]
        closed = closes & (group >= 4) & (group <= 6)
        found = np.bincount(piece * n + group, minlength=len(texts) * n).reshape(-1, n)
        np.add.at(counts, texts, np.column_stack([found, np.bincount(piece, space, len(texts)), np.bincount(piece, closed, len(texts))]))
        hashes, cut = word_hashes(part, ends - ends[0])
        for text, a, b in zip(texts.tolist(), cut[:-1].tolist(), cut[1:].tolist()):
            words[text].append(hashes[a:b])
    count, distinct, repeated = np.zeros((3, len(size)))
    for i, found in enumerate(words):
        count[i] = sum(map(len, found))
        if count[i]:
            distinct[i] = len(np.unique(np.concatenate(found))) / count[i]
            repeated[i] = len(zlib.compress(data[offsets[i]:offsets[i + 1]], 1)) / size[i]
    some = np.maximum(count, 1)
    return np.column_stack([np.sqrt(counts[:, :n] / np.maximum(size, 1)[:, None]), np.log1p(size), np.log1p(count), (size - counts[:, n]) / some,
                            counts[:, n + 1] / some, distinct, np.minimum(repeated, 1.5)])


@dataclass
class QualityModel:
    """A fitted classifier: standardisation, random features, weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(z @ self.waves + self.phase) * np.sqrt(2 / len(self.phase)), np.ones(len(x))])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability that a document is labelled good, 0 to 1."""
        return np.interp(self.features(x) @ self.weights, self.raw, self.calibrated)


def partition_sums(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sums of the vector ``add(statistics, label)`` of all rows; each partition sends one partial sum."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                x = part.column("stats").flatten().to_numpy().reshape(part.num_rows, -1)
                total += add(x, part.column("label").to_numpy().astype(float))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "value"])

    schema = StructType([StructField("cell", IntegerType()), StructField("value", DoubleType())])
    out = np.zeros(size)
    for r in rows.mapInArrow(partial, schema).groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[r.cell] = r.value
    return out


def rising(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Isotonic regression: the rising means closest to ``sums / counts``."""
    blocks: list[list[float]] = []
    for s, n in zip(sums, counts):
        blocks.append([s, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, k = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += n
            blocks[-1][2] += k
    return np.concatenate([np.full(int(k), s / n) for s, n, k in blocks])


def fit_quality(labelled: DataFrame, features: int = FEATURES, bandwidth: float = 6.0, ridge: float = 1e-3,
                seed: int = 11) -> QualityModel:
    """Fit on all rows of ``labelled`` (``stats``, ``label`` 0 or 1).

    Without rows of both labels, every document scores 0.5.
    """
    width = len(text_statistics(pa.array([""], pa.string()))[0])
    sums = partition_sums(labelled, lambda x, y: np.r_[x.sum(0), (x * x).sum(0), len(x), y.sum()], 2 * width + 2)
    n, good = sums[-2:]
    mean = sums[:width] / max(n, 1)
    scale = np.sqrt(np.maximum(sums[width:2 * width] / max(n, 1) - mean**2, 0))
    random = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), random.normal(0, 1 / bandwidth, (width, features)),
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]), np.array([0.5]))
    if not 0 < good < n:
        return model
    d = features + 1
    upper = np.triu_indices(d)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.r_[(z.T @ z)[upper], z.T @ y]

    sums = partition_sums(labelled, equations, len(upper[0]) + d)
    gram = np.zeros((d, d))
    gram[upper] = sums[:-d]
    gram = gram + np.triu(gram, 1).T
    model.weights = np.linalg.solve(gram + ridge * np.eye(d) * max(1.0, n / features / 10), sums[-d:])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.features(x) @ model.weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.r_[np.bincount(at, minlength=BINS), np.bincount(at, y, BINS)]

    sums = partition_sums(labelled, histogram, 2 * BINS)
    used = np.flatnonzero(sums[:BINS])
    model.raw = (used + 0.5) / BINS * 2 - 0.5
    # A little of the raw score keeps the order of documents on level stretches.
    model.calibrated = 0.98 * rising(sums[BINS:][used], sums[:BINS][used]) + 0.02 * np.clip(model.raw, 0, 1)
    return model


def statistics_of(text: Column) -> Column:
    @F.arrow_udf(ArrayType(DoubleType()))
    def stats(column: pa.Array) -> pa.Array:
        x = text_statistics(column)
        return pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())

    return stats(text)


def score_of(stats: Column, model: QualityModel) -> Column:
    """The model's score of a column of statistics."""
    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy().reshape(len(column), -1)
        return pa.array(np.concatenate([model.scores(x[at:at + 2048]) for at in range(0, len(x), 2048)]))

    return score(stats)


def learn_quality(stats: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality") -> QualityModel:
    """The model fitted on the labelled ones of ``stats`` (``doc_id``, ``stats``).

    Learns from every label of 0 or 1 whose document ``learns_from`` allows.
    """
    known = labels.filter(F.col(label).isin(0, 1) & learns_from(F.col(doc_id)))
    known = known.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label"))
    return fit_quality(stored(stats.join(known, "doc_id").select("stats", "label"), "labelled-statistics"))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id and ``score``, the probability of a good label.

    Null and empty texts are scored like any other; repeated rows and null ids
    keep a row each; other columns are left out.
    """
    stats = stored(docs.select(F.col(doc_id).alias("doc_id"), statistics_of(F.col(text)).alias("stats")), "text-statistics")
    return stats.select("doc_id", score_of(F.col("stats"), learn_quality(stats, labels, doc_id)).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns.

    Rows with a null or empty text or a null id are judged like any other;
    repeated rows stay or go together.  Without labels of both kinds every
    row stays.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = stored(docs.select(row, F.col(doc_id).alias("doc_id"), statistics_of(F.col(text)).alias("stats")), "documents-with-statistics")
    model = learn_quality(rows.select("doc_id", "stats"), labels, doc_id)
    return rows.filter(score_of(F.col("stats"), model) >= least).select("document.*")
