"""Exact deduplication of texts by recipes of content-defined chunks.

A text, without white space, is cut where its own characters say so: equal
passages are cut alike wherever they stand.  Every distinct chunk gets one
identifier, verified by the SHA-256 of its content, and a text is then the
ordered list of its chunks' identifiers, its recipe.  Texts are equal when
their recipes are.  Long documents never move; what moves are digests of
their chunks and lists of longs.

Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import keep_rows, stored, text_mark

SPACES = r"[\x20\x09-\x0D]+"

# A chunk ends behind such characters: about once in a thousand in Latin prose, and at the
# sentence ends of other scripts.
CUT = r"(?:[aehr][dglt][ehio][acnst][efrst]|[。！？।؟])"


def chunks(text: Column, least: int, most: int) -> Column:
    """``text`` cut into chunks of ``least`` to ``most`` characters, and a few; the last may be shorter."""
    pattern = rf"(?s).{{{least},{most}}}?(?:{CUT}|\z)|.{{{most}}}|.+"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 512,
                  most: int = 8192) -> DataFrame:
    """Per document: ``row`` (unique), ``doc_id``, ``mark``, ``n_chars``, ``digest`` and ``recipe``.

    ``n_chars`` counts the code points of the original text; ``digest`` is the
    SHA-256 of the text without white space, and ``recipe`` the identifiers of
    its chunks in order.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    bare = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       text_mark(F.col(text)).alias("mark"), F.length(value).cast("long").alias("n_chars"),
                       F.regexp_replace(value, SPACES, "").alias("bare"))
    cut = stored(bare.select("row", "doc_id", "mark", "n_chars", F.unhex(F.sha2("bare", 256)).alias("digest"),
                             F.transform(chunks(F.col("bare"), least, most), lambda c: F.unhex(F.sha2(c, 256)))
                             .alias("chunks")), "chunk-digests")
    names = stored(cut.select(F.explode("chunks").alias("chunk")).distinct()
                   .withColumn("name", F.monotonically_increasing_id()), "chunk-names")
    uses = cut.select("row", "doc_id", "mark", "n_chars", "digest", F.posexplode_outer("chunks").alias("place", "chunk"))
    named = uses.join(names, "chunk", "left").groupBy("row", "doc_id", "mark", "n_chars", "digest")
    in_order = F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "name"))))
    return named.agg(F.transform(in_order, lambda c: c["name"]).alias("recipe"))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``exact_duplicates`` with each row's ``mark``, which tells apart rows that share an id."""
    recipes = stored(chunk_recipes(docs, doc_id, text), "recipes")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = recipes.groupBy("recipe").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.select("recipe", "group_size", F.col("best.doc_id").alias("keep_id"),
                                  F.col("best.row").alias("keep_row")), "recipe-groups")
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "mark")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which document stays of each group of equal texts, per document.

    Texts are equal when they are identical without spaces, tabs and line
    ends.  The row with the most code points in its original text stays, then
    the one with the smallest id; a null id comes last, and of fully repeated
    rows exactly one stays.  A null text counts as empty, and empty texts are
    equal to each other.

    Returns ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space), one row
    per row of ``docs``; other columns are left out.
    """
    return exact_groups(docs, doc_id, text).drop("mark")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``exact_duplicates`` chooses it, with all columns."""
    return keep_rows(docs, exact_groups(docs, doc_id, text), doc_id, text)
