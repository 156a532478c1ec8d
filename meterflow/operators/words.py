"""Tokens, word counts and frequent words over text lines.

Tokens come from built-in regular expressions (``functions.tokens``), so the
work stays inside whole-stage code generation.  Counts are hash aggregates
that combine map-side, which keeps very frequent words cheap to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import tokens, words
from meterflow.operators.ordered import ordered_scan

DEFAULT_SEGMENT_LINES = 10_000


def tokenize_lines(df: DataFrame, line_id: str = "line_id", text: str = "value") -> DataFrame:
    """One row per token: ``line_id``, 0-based ``position`` and ``word``."""
    return df.select(line_id, F.posexplode(tokens(text)).alias("position", "word"))


def word_tokens(df: DataFrame, text: str = "value", keep_empty: bool = False) -> DataFrame:
    """One ``word`` row per token; the empty token only with ``keep_empty``."""
    expr = tokens(text) if keep_empty else words(text)
    return df.select(F.explode(expr).alias("word"))


def word_count(df: DataFrame, text: str = "value", keep_empty: bool = False) -> DataFrame:
    """Occurrences of each token over all lines: ``word``, ``count``.

    ``keep_empty=True`` is the batch count, which also counts the empty token
    that a line starting with a separator yields; the streaming count drops it.
    """
    return word_tokens(df, text, keep_empty).groupBy("word").count()


def running_word_count(df: DataFrame, line_id: str = "line_id", text: str = "value",
                       segment_lines: int | None = DEFAULT_SEGMENT_LINES) -> DataFrame:
    """Every occurrence of a non-empty word with the word's count so far.

    Occurrences are ordered by line, then position.  Frequent words are cut
    into segments of ``segment_lines`` lines, so no task holds every
    occurrence of a word (see ``ordered.ordered_scan``).  Fixed line ranges
    need no statistics pass, which would tokenize every line once more;
    with ``segment_lines=None`` segments are sized per word instead.
    """
    toks = tokenize_lines(df, line_id, text).filter(F.col("word") != "")
    bucket = None if segment_lines is None else F.floor(F.col(line_id) / F.lit(segment_lines)).cast("long")
    scanned = ordered_scan(toks, ["word"], [line_id, "position"], bucket,
                           step=lambda cur, prev, has_prev: F.lit(1).cast("long"), step_uses_prev=False)
    return scanned.select(line_id, "position", "word", F.col("running").alias("count"))


def top_words(df: DataFrame, n: int = 20, text: str = "value") -> DataFrame:
    """The ``n`` most frequent non-empty words, ties by word: ``rank``, ``word``, ``count``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of ``n`` rows per partition, not a full sort.
    """
    top = word_count(df, text).orderBy(F.desc("count"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def approx_distinct_words(df: DataFrame, text: str = "value", lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the number of distinct non-empty words.

    A DataSketches HLL sketch with ``2^lg_k`` buckets (standard error about
    ``1.04 / sqrt(2^lg_k)``, 0.4% at the default) is built per partition and
    merged; its size is fixed, whatever the number of words.
    """
    sketch = F.hll_sketch_agg("word", lg_k)
    return word_tokens(df, text).agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_words"))


def frequent_words(df: DataFrame, min_share: float = 0.001, candidate_share: float = 0.0008,
                   text: str = "value") -> DataFrame:
    """Every word holding at least ``min_share`` of all tokens, with its count.

    Two passes in bounded memory.  First ``freqItems`` (a Misra-Gries style
    summary of at most ``1 / candidate_share`` counters per partition) yields
    a superset of the words above ``candidate_share``.  Then the tokens are
    counted against that bounded candidate list, broadcast by construction,
    with every other word folded into one null group; the grand total comes
    from the same small aggregate.  The counts returned are exact.
    """
    toks = word_tokens(df, text)
    cands = (toks.freqItems(["word"], candidate_share)
             .select(F.explode("word_freqItems").alias("word"))
             .withColumn("_hit", F.lit(True)))
    marked = toks.join(F.broadcast(cands), "word", "left")
    grouped = marked.groupBy(F.when(F.col("_hit"), F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (grouped.withColumn("_total", total)
            .filter(F.col("word").isNotNull() & (F.col("n") >= F.lit(min_share) * F.col("_total")))
            .select("word", F.col("n").alias("est_count")))
