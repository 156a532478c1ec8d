"""Token counts of whole texts without encoding them.

A text's token count is the sum over its pre-tokens, and most pre-tokens are
among a few thousand frequent ones.  Two tiers answer them inside each task:
a compact table of the frequent ones' lengths, broadcast once, and a cache in
each Python worker for the rest, filled by the tokenizer's own library.  No
pre-token is ever shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow.llm.common import slices
from meterflow.llm.encoding import PLAIN_SPLIT, UNUSUAL, load_encoder

SAMPLE_ROWS = 20_000
FREQUENT = 50_000
WORKER_CACHE = 500_000
# Longer pre-tokens hardly ever come again, and would fill the worker's memory.
CACHED_CHARS = 100


class PretokenLengths(dict):
    """Token counts by pre-token: the frequent ones, and what the worker has met since."""

    def __init__(self, frequent: dict[str, int], tokenizer: str, most: int):
        super().__init__(frequent)
        self.frequent, self.most, self.encode = frequent, most, load_encoder(tokenizer).slow.encode

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word, add_special_tokens=False).ids)
        if len(word) > CACHED_CHARS:
            return n
        if len(self) >= len(self.frequent) + self.most:
            self.clear()
            self.update(self.frequent)
        self[word] = n
        return n


def frequent_pretokens(docs: DataFrame, tokenizer: str, text: str = "text", sample_rows: int = SAMPLE_ROWS,
                       most: int = FREQUENT) -> dict[str, int]:
    """Token counts of the ``most`` most frequent pre-tokens in about ``sample_rows`` texts.

    The table only saves work, so neither bound changes a count.
    """
    rows = docs.count()
    sample = docs.select(F.col(text).alias("text"))
    if rows > sample_rows:
        sample = sample.sample(sample_rows / rows, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches, "text"):
            for value in batch.column("text").to_pylist():
                if value and not UNUSUAL.search(value):
                    found.update(PLAIN_SPLIT.findall(value))
        top = [(w, n) for w, n in found.most_common(most) if len(w) <= CACHED_CHARS]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])
    words = (sample.mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(most).select("word"))
    encode = load_encoder(tokenizer).slow.encode
    return {r.word: len(encode(r.word, add_special_tokens=False).ids) for r in words.collect()}


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 worker_cache: int = WORKER_CACHE) -> DataFrame:
    """Per document: its id, ``n_bytes`` of UTF-8 and ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every
    executor has; counts are what that library gives for the whole text
    without added special tokens.  A null text counts as empty; repeated rows
    and null ids keep a row each; other columns are left out.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pretokens(docs, tokenizer, text))
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        if encoder.fast is None:
            length = None
        else:
            length = PretokenLengths(frequent.value, tokenizer, worker_cache).__getitem__

        def tokens(value: str | None) -> int:
            if not value:
                return 0
            if length is None or UNUSUAL.search(value) or any(s in value for s in encoder.special):
                return len(encoder.slow.encode(value, add_special_tokens=False).ids)
            return sum(map(length, PLAIN_SPLIT.findall(value)))

        for batch in slices(batches, "text"):
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            counts = pa.array([tokens(v) for v in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, counts], schema.names)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(count, schema)
