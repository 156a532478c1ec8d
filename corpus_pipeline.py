"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where the folder holds the labels, and
returns the documents that go on, with their columns; the last returns
sequences.  ``run`` writes every stage's result to the shared checkpoint
folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.common import stored
from meterflow.llm.exact_dedup import drop_exact_duplicates
from meterflow.llm.jobs import SEQUENCE_LENGTH, SOURCE_WEIGHTS, documents, tokenizer_path
from meterflow.llm.mixing import mixed_documents
from meterflow.llm.near_dedup import drop_near_duplicates
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import good_documents
from meterflow.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, accepts."""
    return good_documents(docs, spark.read.parquet(table_path(folder, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens, with their ids."""
    return pack_documents(docs, tokenizer_path(), SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
