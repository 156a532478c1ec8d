"""The corpus operators applied to whole stored tables.

Each job takes (spark, folder), where the folder holds ``<table>.parquet``,
and returns one row per document, page, piece or query with the columns that
its docstring names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    page_text,
    quality,
    repeated_text,
    token_alignment,
    token_counts,
    toxicity,
    vector_search,
)
from meterflow.llm.common import held_out
from meterflow.sources.tables import table_path

SOURCE_WEIGHTS = [5, 2, 1]
SEQUENCE_LENGTH = 1024
TOKEN_LIMIT = 512


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of each document: doc_id, size, source_size, target, taken."""
    return mixing.mix_sources(documents(spark, folder), SOURCE_WEIGHTS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_path(), SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones that aren't held out."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = quality.score_quality(documents(spark, folder), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from those that aren't held out."""
    found = language.identify_languages(documents(spark, folder))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one stays."""
    return near_dedup.near_duplicates(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return vector_search.top_by_inner_product(vectors, F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its number of characters."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return page_text.extract_texts(pages).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier, as sizes and a digest."""
    found = repeated_text.remove_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, with a digest of the groups."""
    files = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    aligned = token_alignment.align_documents(documents(spark, folder), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.count_links(aligned, len(token_alignment.load_pair(*files).second))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of four fifths of them."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = toxicity.score_toxicity(documents(spark, folder), labels.filter(fifth != 0))
    return scored.select("doc_id", F.coalesce(fifth == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
