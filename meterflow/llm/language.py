"""Language identification with language-bitmask n-gram filters.

The frequent byte n-grams of every language go into one Bloom filter whose
cells hold a bit per language instead of a single bit.  One lookup therefore
tells all languages that use an n-gram.  A text's bits are counted per
language, corrected for the filter's false positives, and the largest count
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from meterflow.llm.common import learns_from, mix64, slices, stored, utf8_buffer

GRAM = 4
SAMPLE_ROWS = 5_000
GRAMS = 40_000
CELLS = 1 << 20
UNKNOWN = "und"


def grams_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte n-grams of the lower-cased words, each as a number, and the row of each.

    Everything that isn't a letter counts as a space, so n-grams also show how
    words begin and end.
    """
    data, offsets = utf8_buffer(pc.utf8_lower(pc.fill_null(column, "")))
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    data = np.where(letter, data, 32).astype(np.uint32)
    if len(data) < GRAM:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    n = len(data) - GRAM + 1
    gram = data[:n] << 24 | data[1:n + 1] << 16 | data[2:n + 2] << 8 | data[3:]
    # Within one text, and mostly letters.
    use = (row[:n] == row[GRAM - 1:]) & (letter[1:n + 1] & (letter[:n] | letter[2:n + 2]))
    return gram[use], row[:n][use]


def cells_of(gram: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix64(gram.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return h & np.uint64(cells - 1), h >> np.uint64(32) & np.uint64(cells - 1)


@dataclass
class LanguageFilter:
    """``masks`` has a bit per language in each cell; ``chance`` is each language's false-positive rate.

    A cell takes as many 64-bit words as the languages need: ``masks[w]`` holds
    word ``w`` of every cell, with languages ``64 * w`` to ``64 * w + 63``.
    """

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clearly it leads, 0 to 1."""
        gram, row = grams_of(column)
        a, b = cells_of(gram, self.masks.shape[1])
        total = np.bincount(row, minlength=len(column))
        width = len(self.languages)
        hits = np.zeros(len(column) * width)
        for word, masks in enumerate(self.masks):
            found, at = masks[a] & masks[b], row * width + 64 * word
            # One set bit of every n-gram at a time, so the work follows the bits and not the number of languages.
            while (on := found != 0).any():
                found, at = found[on], at[on]
                lowest = found & (~found + np.uint64(1))
                hits += np.bincount(at + np.log2(lowest).astype(np.int64), minlength=len(hits))
                found = found ^ lowest
        hits = hits.reshape(len(column), width) / np.maximum(total, 1)[:, None]
        share = np.zeros((len(column), max(2, width)))
        share[:, :width] = np.clip((hits - self.chance) / (1 - self.chance), 0, 1)
        best = share.argmax(1)
        ranked = np.sort(share, 1)
        lead = np.where(ranked[:, -1] > 0, 1 - ranked[:, -2] / np.maximum(ranked[:, -1], 1e-12) / 2, 0.0)
        return [self.languages[i] for i in best], lead


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample_rows: int = SAMPLE_ROWS, grams: int = GRAMS, cells: int = CELLS) -> LanguageFilter:
    """Fit the filter on about ``sample_rows`` texts of each language that ``learns_from`` allows.

    Every language with such texts is learned.  Of each, the ``grams`` most frequent n-grams count that are at
    least a third as frequent there as in any other language.
    """
    known = docs.filter(F.col(lang).isNotNull() & learns_from(F.col(doc_id)))
    known = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(doc_id).alias("id"))
    rows = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageFilter([UNKNOWN], np.zeros((1, cells), np.uint64), np.zeros(1))
    part = F.pmod(F.xxhash64(F.col("id"), F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    sizes = F.broadcast(docs.sparkSession.createDataFrame(list(rows.items()), "lang string, size long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            number = pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy().astype(np.int64)
            gram, row = grams_of(batch.column("text"))
            both, n = np.unique(number[row] << 32 | gram.astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(both >> 32), pa.array(both & 0xFFFFFFFF), pa.array(n)],
                                             ["lang", "gram", "n"])

    schema = StructType([StructField(c, LongType()) for c in ("lang", "gram", "n")])
    found = known.join(sizes, "lang").filter(part * F.col("size") < sample_rows).select("lang", "text").mapInArrow(count, schema)
    found = found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = found.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    own = F.col("rate") * 3 >= F.max("rate").over(Window.partitionBy("gram"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    found = found.withColumn("own", own).filter("own and n > 1").withColumn("rank", rank).filter(F.col("rank") <= grams)
    found = stored(found.select("lang", "gram"), "language-grams")

    masks = np.zeros((-(-len(languages) // 64), cells), np.uint64)
    for word, mask in enumerate(masks):
        table = found.filter(F.shiftright("lang", 6) == word).toPandas()
        bits = np.uint64(1) << (table["lang"].to_numpy(np.uint64) & np.uint64(63))
        for cell in cells_of(table["gram"].to_numpy(np.uint64), cells):
            np.bitwise_or.at(mask, cell, bits)
    fill = np.array([(masks[i >> 6] >> np.uint64(i & 63) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilter(languages, masks, fill**2)


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: its id, ``lang_pred`` and ``score`` (how clearly that language leads, 0 to 1).

    Predictions see the text alone.  A null text or one without letters is
    ``und`` with score 0; repeated rows and null ids keep a row each; other
    columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs, doc_id, text, lang))
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            names, score = model.value.predict(batch.column("text"))
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.if_else(letters, pa.array(names, pa.string()), UNKNOWN),
                 pc.if_else(letters, pa.array(score), 0.0)], schema.names)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(predict, schema)
