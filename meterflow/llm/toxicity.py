"""Scoring documents for toxicity.

Each text becomes a short list of rates: how often words of a few lexicons
occur, how near to someone who is spoken to, how crowded the worst stretch is,
how many of them are written in disguise, and how the text uses capitals and
punctuation.  As no lexicon knows every language, the labelled texts add marks
of their own: beginnings of words that toxic documents have far more often
than others.  Gradient-boosted trees learn from these rates, and isotonic
calibration on labels that the trees haven't seen turns their scores into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from meterflow.llm.common import mix64, slices, stored, utf8_buffer
from meterflow.llm.quality import rising

# Insults, contempt, profanity and threats in English, German, French and Spanish.
LEXICONS = {
    "insults": (
        "idiot idiots moron morons loser losers clown clowns fool fools imbecile cretin dumbass jerk creep coward freak pig scum "
        "scumbag lowlife bastard bitch dimwit halfwit liar trottel depp versager arschloch schwachkopf dummkopf abschaum "
        "crétin abruti connard salaud imbécile débile ordure imbécil estúpido cabrón escoria payaso"),
    "contempt": (
        "stupid pathetic worthless disgusting trash garbage useless ugly dumb ridiculous vile filthy hopeless brainless "
        "dumm widerlich wertlos erbärmlich ekelhaft stupide minable dégoûtant pitoyable asqueroso patético inútil"),
    "profanity": (
        "fuck fucking fucked shit shitty crap damn asshole bullshit scheiße scheiss verdammt merde putain mierda joder puta"),
    "threats": (
        "kill die hurt destroy punch strangle murder beat burn umbringen töten schlagen verrecke tuer crever matar morir golpear"),
}
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi te ton ta vous votre tú ti usted tus".split()
NEAR = 5  # words between an offence and the one it is aimed at
STRETCH = 50  # words of the stretch whose worst case counts

WORD = re.compile(r"[^\W\d_]+")
# Words that hold digits or signs before or between letters.
BROKEN = re.compile(r"(?<!\S)(?=[^\W\d_]*+[\d_@$!*.\-+#]++[^\W\d_])[\w@$!*.\-+#]{3,40}+")
DISGUISE = str.maketrans("0134578@$!", "oieastbasi")
REPEATED = re.compile(r"(.)\1+")

# Kinds of bytes: letters (other than ASCII ones included), capitals, exclamation and question marks, signs of disguise, other punctuation.
LETTER, CAPITAL, MARK, SIGN, OTHER = range(1, 6)
_KIND = np.zeros(256, np.uint8)
_KIND[128:] = LETTER
for _kind, _chars in ((LETTER, "abcdefghijklmnopqrstuvwxyz"), (CAPITAL, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (OTHER, "\"%&'(),/:;<=>[\\]^`{|}~"),
                      (SIGN, "0123456789_@$*.-+#"), (MARK, "!?")):
    _KIND[np.frombuffer(_chars.encode(), np.uint8)] = _kind

# Bytes of the word beginnings that may become marks, and the cells in which they are counted by hash.
SHORTEST, LONGEST = 4, 12
CELLS = 1 << 20
# Standard deviations by which a mark is more frequent in toxic documents.
SURE = 5.0

TREES = 20
DEPTH = 3
MOST_LABELS = 1_000_000
BINS = 1024


class ToxicityFeatures:
    """Turns texts into rates; ``lexicons`` maps a name to words in lower case, separated by spaces."""

    def __init__(self, lexicons: dict[str, str] = LEXICONS):
        self.kinds = len(lexicons)
        self.code = {w: i for i, words in enumerate(lexicons.values()) for w in words.split()}
        self.plain = {REPEATED.sub(r"\1", w) for w in self.code}
        self.offences = {*self.code}
        self.code |= dict.fromkeys(SECOND_PERSON, self.kinds)

    def disguised(self, text: str) -> int:
        """Words of the lexicons written with other signs between or in place of letters."""
        found = 0
        for part in BROKEN.findall(text):
            part = part.strip("!*.-+#_")
            words = (re.sub(r"[\W_]+", "", part.translate(DISGUISE)), re.sub(r"[\W\d_]+", "", part))
            if any(REPEATED.sub(r"\1", w) in self.plain for w in words) and self.offences.isdisjoint(WORD.findall(part)):
                found += 1
        return found

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        words = WORD.findall(text.lower())
        n = max(1, len(words))
        code = np.array([(i, c) for i, c in enumerate(map(self.code.get, words)) if c is not None], np.int64).reshape(-1, 2)
        spoken_to = code[code[:, 1] == self.kinds, 0]
        at = code[code[:, 1] < self.kinds, 0]
        rates = np.bincount(code[:, 1], minlength=self.kinds + 1) / n
        behind = np.searchsorted(spoken_to, at - NEAR) < np.searchsorted(spoken_to, at + NEAR, "right")
        crowd = (np.arange(len(at)) - np.searchsorted(at, at - STRETCH) + 1).max(initial=0)
        kind = _KIND[np.frombuffer(text.encode(), np.uint8)]
        broken = ((kind[:-1] >= MARK) & (kind[1:] <= CAPITAL) & (kind[1:] > 0)).any()
        capital = kind == CAPITAL
        shouted = (capital[2:] & capital[1:-1] & capital[:-2]).sum()
        shares = np.bincount(kind, minlength=OTHER + 1)[CAPITAL:] / max(1, len(kind))
        return [*rates, behind.sum() / n, crowd, np.log1p(len(at)), self.disguised(text.lower()) / n if broken else 0.0, *shares,
                shouted / max(1, len(kind)), np.log(n)]


def word_beginnings(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 1 to ``LONGEST`` bytes: words that are as long, their texts, and cells of their beginnings, in lower case."""
    data, offsets = utf8_buffer(pc.utf8_lower(column.cast(pa.large_string())))
    letter = _KIND[data] == LETTER
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    at = np.flatnonzero(letter & (border[:-1] | ~np.r_[False, letter[:-1]]))
    size = np.flatnonzero(letter & (border[1:] | ~np.r_[letter[1:], False])) + 1 - at
    word, text, mixed = np.arange(len(at)), np.searchsorted(offsets, at, "right") - 1, np.zeros(len(at), np.uint64)
    for n in range(1, LONGEST + 1):
        long = size >= n
        at, size, word, text, mixed = at[long], size[long], word[long], text[long], mixed[long]
        mixed = mix64(mixed * np.uint64(257) + data[at + n - 1])
        yield word, text, (mixed % np.uint64(CELLS)).astype(np.int64)


class Marks:
    """Cells of word beginnings that toxic documents have more often, and the logarithm of how much more."""

    def __init__(self, cells: np.ndarray, weights: np.ndarray):
        self.cells, self.weights = cells, weights

    def rates(self, column: pa.Array) -> np.ndarray:
        """Per text: the mean weight of its words, the highest, and the share of words with a mark."""
        table = np.zeros(CELLS)
        table[self.cells] = self.weights
        weight = words = None
        for n, (word, text, cells) in enumerate(word_beginnings(column), 1):
            if n == 1:
                weight, words = np.zeros(len(word)), text
            if n >= SHORTEST:
                weight[word] = np.maximum(weight[word], table[cells])
        highest = np.zeros(len(column))
        np.maximum.at(highest, words, weight)
        some = np.maximum(np.bincount(words, minlength=len(column)), 1)
        return np.column_stack([np.bincount(words, weight, len(column)) / some, highest, np.bincount(words, weight > 0, len(column)) / some])


def learn_marks(labelled: DataFrame) -> Marks:
    """The marks of ``labelled`` (``text``, ``label`` 0 or 1); none without rows of both labels.

    Every partition counts the documents that have a beginning, by label.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CELLS, np.int64)
        for part in slices(batches, "text"):
            label = part.column("label").to_numpy().astype(np.int64)
            for n, (_, text, cells) in enumerate(word_beginnings(part.column("text")), 1):
                if n >= SHORTEST:
                    once = np.unique(text * CELLS + cells)
                    total += np.bincount(label[once // CELLS] * CELLS + once % CELLS, minlength=2 * CELLS)
        clean, toxic = total.reshape(2, CELLS)
        found = np.flatnonzero(clean + toxic)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(toxic[found]), pa.array(clean[found])], ["cell", "toxic", "clean"])

    rows, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < rows:
        return Marks(np.zeros(0, np.int64), np.zeros(0))
    counts = labelled.select("text", "label").mapInArrow(count, "cell long, toxic long, clean long").groupBy("cell").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    among_toxic, among_clean, share = F.col("toxic") / toxic, F.col("clean") / (rows - toxic), (F.col("toxic") + F.col("clean")) / rows
    spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / (rows - toxic)))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (rows - toxic + 1)))
    marks = counts.filter(among_toxic - among_clean > SURE * spread).select("cell", weight.alias("weight")).toArrow()
    return Marks(marks["cell"].to_numpy(), marks["weight"].to_numpy())


def features_of(text: Column, marks: Marks, lexicons: dict[str, str] = LEXICONS) -> Column:
    """A column of ``ToxicityFeatures``, followed by the rates of ``marks``."""
    find = ToxicityFeatures(lexicons)

    @F.arrow_udf(ArrayType(DoubleType()))
    def features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = (part.column("text") for part in slices([pa.record_batch([column], ["text"])], "text"))
            rows = chain.from_iterable(zip(map(find, part.to_pylist()), marks.rates(part).tolist()) for part in parts)
            yield pa.array((known + learned for known, learned in rows), pa.list_(pa.float64()))

    return features(text)


def random_share(rows: DataFrame, n: int, most: int) -> DataFrame:
    """``rows``, or about ``most`` of them by their ``key`` if their number ``n`` is higher."""
    return rows.filter(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) < int(most / n * (1 << 30))) if n > most else rows


class ToxicityModel:
    """Boosted trees, and the rising steps that turn their scores into probabilities."""

    def __init__(self, trees: GBTClassificationModel | None, raw: np.ndarray, calibrated: np.ndarray):
        self.trees, self.raw, self.calibrated = trees, raw, calibrated

    def raw_scores(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``raw``, 0 to 1, from their ``features``."""
        if self.trees is None:
            return rows.withColumn("raw", F.lit(0.0))
        scored = self.trees.transform(rows.withColumn("vector", array_to_vector("features")))
        return scored.withColumn("raw", F.element_at(vector_to_array("probability"), 2)).drop("vector", "rawPrediction", "probability", "prediction")

    def scores(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score``: the probability of a toxic label, from the nearest steps on both sides."""
        raw, calibrated = self.raw, self.calibrated

        @F.arrow_udf(DoubleType())
        def calibrate(column: pa.Array) -> pa.Array:
            return pa.array(np.interp(column.to_numpy(zero_copy_only=False), raw, calibrated))

        return self.raw_scores(rows).withColumn("score", calibrate("raw")).drop("raw")


def fit_toxicity(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, most_labels: int = MOST_LABELS) -> ToxicityModel:
    """Fit on ``labelled`` (``key`` long, ``features``, ``label`` 0 or 1).

    Beyond ``most_labels`` rows, a random share of about so many is used.
    Three quarters of the rows go to the trees, the rest to the calibration.
    Without rows of both labels every document scores the share of toxic
    ones, and 0 without any.
    """
    n, toxic = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    labelled = random_share(labelled, n, most_labels)
    for_trees = F.pmod(F.xxhash64("key"), F.lit(4)) > 0
    kinds = labelled.filter(for_trees).agg(F.count_distinct("label")).first()[0]
    if kinds < 2:
        return ToxicityModel(None, np.array([0.0]), np.array([(toxic or 0) / max(n, 1)]))
    booster = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.2, maxBins=64,
                            minInstancesPerNode=20, seed=3)
    rows = labelled.select(array_to_vector("features").alias("vector"), F.col("label").cast("double").alias("label"), for_trees.alias("learn"))
    model = ToxicityModel(booster.fit(rows.filter("learn").drop("learn")), np.array([0.0]), np.array([0.0]))
    place = F.least(F.floor(F.col("raw") * BINS), F.lit(BINS - 1)).alias("bin")
    steps = (model.raw_scores(labelled.filter(~for_trees)).groupBy(place)
             .agg(F.avg("raw").alias("raw"), F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect())
    if steps:
        model.raw = np.array([s.raw for s in steps])
        model.calibrated = rising(np.array([float(s.toxic) for s in steps]), np.array([float(s.n) for s in steps]))
    else:
        model.raw = model.calibrated = np.array([0.0, 1.0])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Per document: its id and ``score``, the probability of a toxic label.

    Learns from ``labels`` of 0 or 1 that belong to a document; beyond
    ``MOST_LABELS`` of them, from a random share.  Null and empty texts are
    scored like any other; repeated rows and null ids keep a row each; other
    columns are left out.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label"))
    some = random_share(known.withColumn("key", F.xxhash64("doc_id")), known.count(), MOST_LABELS).drop("key")
    # The labels go to the texts, as these are far larger.
    marks = learn_marks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(some), "doc_id"))
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), features_of(F.col(text), marks).alias("features")), "toxicity-features")
    known = rows.join(known, "doc_id").select(F.xxhash64("doc_id").alias("key"), "features", "label")
    model = fit_toxicity(stored(known, "toxicity-labels"))
    return model.scores(rows).select("doc_id", "score")
