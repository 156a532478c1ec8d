"""The stages from raw documents to packed sequences, on odd rows."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score double, size long, key string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with nulls, blanks, repeated rows and ids, and columns named like those the stages add."""
    random = np.random.default_rng(8)
    words = "the of and river stone bright walks slowly near old bridge tower garden evening".split()
    texts = [" ".join(random.choice(words, int(n))) for n in random.integers(20, 90, 30)]
    texts += [texts[0], texts[1].replace(" ", "\n"), texts[2] + " end", None, "", " \t", "a", "word " * 50_000]
    found = [(i, t, None, ["a", "b", None][i % 3], 0.5, 1, "k") for i, t in enumerate(texts)]
    return [*found, found[4], (5, "another text under a used id", None, "a", 0.5, 1, "k"), (None, texts[6], None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels of one kind only, by which the classifier rejects nothing."""
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1, 1, 0), (2, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_filters_return_whole_rows(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    everything = Counter(rows)
    for name in ("quality", "exact duplicates", "near duplicates"):
        kept = STAGES[name](spark, docs, folder)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert Counter(map(tuple, kept.collect())) <= everything, name


def test_one_document_of_each_group_stays(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    exact = Counter("".join((r.text or "").split()) for r in STAGES["exact duplicates"](spark, docs, folder).collect())
    assert exact == Counter({"".join((r[1] or "").split()) for r in rows})
    near = [r.doc_id for r in STAGES["near duplicates"](spark, docs, folder).collect()]
    assert {0, 1, 2, 3} <= set(near) and not {30, 31, 32} & set(near)


def test_mix_repeats_whole_rows(spark, rows, folder):
    found = Counter(map(tuple, STAGES["source mix"](spark, spark.createDataFrame(rows, SCHEMA), folder).collect()))
    repeated = Counter(rows)
    assert found and all(n <= 3 * repeated[row] for row, n in found.items())
    assert all((row[1] or "").split() for row in found)


def test_all_stages(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    ends = Counter(p.doc_id for p in pieces if p.start + p.length == p.doc_tokens)
    assert ends and set(ends) <= {r[0] for r in rows}


def test_no_documents(spark, folder):
    for name, stage in STAGES.items():
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0, name
