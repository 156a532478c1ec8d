"""Mixing sources of a corpus to target weights.

Every document gets a hash-random key.  Within a source, keys are cut into
ranges; sums of sizes per range, added up in order, tell in which range the
source's budget ends, and only that range is sorted to find the exact key.
Documents before it are taken once more than those behind it, and budgets
above a source's size repeat it in epochs.

The plan has one row per source.  Applying it to the documents needs no
shuffle of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import WORD, stored

# Ranges of hash-random keys per source; the one that holds the cut is sorted.
RANGES = 4096


def word_count(text: str) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: list[float], most_epochs: float = 3.0) -> DataFrame:
    """Target size per source: its weight's share of all words, at most ``most_epochs`` times its own size.

    ``sizes`` has ``source`` and ``source_size``.  Sources by code point, null
    last, take ``weights`` in turn.  What a source cannot take goes to the
    others by weight, until none is above its limit: the sources are filled in
    the order in which they reach their limit, so one pass finds who does.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    x = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    x = (x.withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
         .withColumn("rest", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
         .withColumn("level", F.col("left") / F.col("rest"))
         .withColumn("open", F.col("limit") > F.col("level") * F.col("weight")))
    # The first source that stays below its limit sets the level for all behind it.
    level = F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("limit") / F.col("weight")))
    x = x.withColumn("share", level.over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("share") * F.col("weight"), F.col("limit")))
    return x.select("source", "source_size", target.alias("target"))


def measured(docs: DataFrame, doc_id: str, text: str, source: str, seed: int) -> DataFrame:
    """Source, size and hash-random key of each row.  Only rows with equal id and text share a key."""
    key = F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"),
                       key.alias("key"))


def mix_plan(rows: DataFrame, weights: list[float], most_epochs: float = 3.0) -> DataFrame:
    """Where each source's budget ends, from rows of ``source``, ``size`` and ``key``.

    One row per source: ``source_size``, ``target``, ``epochs`` (times that
    every document is taken), ``cut`` (documents with smaller keys are taken
    once more), ``part`` (words to take at the cut) and ``part_size`` (words
    there are at the cut).
    """
    span = F.shiftright("key", 64 - RANGES.bit_length() + 1).alias("span")
    spans = stored(rows.groupBy("source", span).agg(F.sum("size").alias("words")), "mix-ranges")
    sizes = spans.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    plan = stored(source_targets(sizes, weights, most_epochs).withColumn("epochs", epochs)
                  .withColumn("over", budget - F.col("epochs") * F.col("source_size")), "mix-targets")

    def cut(found: DataFrame, by: str, keys: list[str]) -> DataFrame:
        """Of rows with ``words`` and ``over``, the one per source in which the running sum passes ``over``."""
        ahead = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        found = found.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
        inside = (F.col("ahead") <= F.col("over")) & (F.col("over") < F.col("ahead") + F.col("words"))
        return found.filter(inside).select("source", *keys, (F.col("over") - F.col("ahead")).alias("over"))

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    over = plan.select(F.col("source").alias("of"), "over")
    first = stored(cut(spans.join(over, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "span", ["span"]), "mix-cut-ranges")
    first = first.select(F.col("source").alias("of"), F.col("span").alias("at"), "over")
    ties = (rows.withColumn("span", span).join(first, F.col("source").eqNullSafe(F.col("of")) & (F.col("span") == F.col("at")))
            .groupBy("source", "key", "over").agg(F.sum("size").alias("words")))
    sizes_at = F.col("words").alias("part_size")
    cuts = cut(ties, "key", [F.col("key").alias("cut"), sizes_at]).withColumnRenamed("over", "part")
    cuts = cuts.withColumnRenamed("source", "of")
    plan = plan.join(cuts, plan["source"].eqNullSafe(cuts["of"]), "left")
    return stored(plan.select("source", "source_size", "target", "epochs", "cut", "part", "part_size"), "mix-plan")


def words_taken(rows: DataFrame, plan: DataFrame, whole: bool = False) -> DataFrame:
    """``rows`` with their source's ``source_size`` and ``target``, and the words ``taken`` of each.

    Where the budget ends inside a document, its first words are taken, or,
    with ``whole``, all or none of it, whichever is nearer.  Rows that share a
    key share its words in proportion.
    """
    plan = plan.withColumnRenamed("source", "of")
    part = F.floor(F.col("part") * F.col("size") / F.col("part_size"))
    if whole:
        part = F.when(F.col("part") * 2 >= F.col("part_size"), F.col("size")).otherwise(0)
    more = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), part).otherwise(0)
    taken = (F.col("epochs") * F.col("size") + more).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("taken", taken).drop(
        "of", "epochs", "cut", "part", "part_size")


def mix_sources(docs: DataFrame, weights: list[float], most_epochs: float = 3.0, doc_id: str = "doc_id",
                text: str = "text", source: str = "source", seed: int = 1) -> DataFrame:
    """Words that a mix of all sources takes of each document.

    ``weights`` go to the sources by code point, null last, in turn; together
    the sources take as many words as there are.  Returns ``doc_id``,
    ``size``, ``source_size``, ``target`` and ``taken``, one row per row of
    ``docs``; other columns are left out.  Documents without words take part
    with size 0; a null source is a source; reruns agree.
    """
    rows = stored(measured(docs, doc_id, text, source, seed), "mix-sizes")
    taken = words_taken(rows, mix_plan(rows, weights, most_epochs))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: list[float], most_epochs: float = 3.0, doc_id: str = "doc_id",
                    text: str = "text", source: str = "source", seed: int = 1) -> DataFrame:
    """The documents of the mix itself: rows of ``docs``, whole, each as often as the mix takes it.

    Documents without words (null, empty or blank texts) add nothing to a mix
    and are left out.  Repeated rows count each time, a null source is a
    source of its own, and an empty table gives an empty mix.
    """
    plan = mix_plan(stored(measured(docs, doc_id, text, source, seed), "mix-sizes"), weights, most_epochs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    keyed = docs.select(row, *[c.alias(n) for n, c in (
        ("source", F.col(source)), ("size", word_count(text)),
        ("key", F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.col(text))))])
    taken = words_taken(keyed, plan, whole=True)
    times = F.when(F.col("size") > 0, (F.col("taken") / F.col("size")).cast("int")).otherwise(0)
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")
