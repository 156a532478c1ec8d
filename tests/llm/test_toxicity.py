"""Toxicity scores on held-out rows, and the rates that they rest on."""

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import toxicity

SCHEMA = "doc_id long, text string, features string, label string"


def made_up(n=600):
    """Made-up documents, of which every fourth insults its reader, now and then in disguise."""
    random = np.random.default_rng(6)
    words = "the of and river stone bright walks slowly near old bridge you your".split()
    rows, labels = [], []
    for i in range(n):
        text = [*random.choice(words, int(random.integers(20, 200)))]
        if i % 4 == 0:
            for insult in random.choice(["idiot", "you moron", "1d10t", "stup.id", "pathetic clown"], 3):
                text.insert(int(random.integers(len(text))), insult)
        rows.append((i, " ".join(text), "clash", "clash"))
        labels.append((i, int(i % 4 == 0)))
    return rows, labels


def test_held_out_documents(spark):
    rows, labels = made_up()
    odd = [(None, None, None, None), (900, "", None, None), (901, "x" * 300_000, None, None), (902, "fine words " * 30_000 + "you idiot", None, None),
           (5, rows[5][1], None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (3, None), (7, 9), (5000, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, known).collect()
    assert len(found) == len(rows + odd) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    right = [(score[i] >= 0.5) == bool(label) for i, label in labels if i % 5 == 0]
    assert sum(right) >= 0.98 * len(right)
    assert score[900] < 0.5 and score[901] < 0.5


def test_words_that_no_lexicon_knows(spark):
    random = np.random.default_rng(8)
    # Made-up words; those that begin with "grombel" are insults, but a clean text may have one.
    plain = [a + b for a in ("mira", "tolu", "sen", "kavi") for b in ("do", "pesh", "lun", "ré", "ta")]
    rows, labels = [], []
    for i in range(800):
        text, insults = [*random.choice(plain, 80)], 4 if i % 4 == 0 else i % 3 == 0
        for end in random.choice(["ak", "ione", "usti", "", "éba"], int(insults)):
            text.insert(int(random.integers(len(text))), random.choice(["grombel", "Grombel"]) + end)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    known = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, known).collect()}
    right = [(score[i] >= 0.5) == bool(label) for i, label in labels if i % 5 == 0]
    assert sum(right) >= 0.98 * len(right)


def test_marks_are_rated_per_text():
    first = {n: cells for n, (_, _, cells) in enumerate(toxicity.word_beginnings(pa.array(["grom"])), 1)}
    marks = toxicity.Marks(first[4], np.array([2.0]))
    found = marks.rates(pa.array(["GROMBEL is a word", None, "", "gro", "a grom, gromé"]))
    assert found.tolist() == [[0.5, 2, 0.25], [0, 0, 0], [0, 0, 0], [0, 0, 0], [4 / 3, 2, 2 / 3]]


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(0, 1), (1, 1)], 1.0), ([(0, 0)], 0.0)])
def test_without_both_labels(spark, labels, score):
    docs = spark.createDataFrame(made_up(4)[0], SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, known).collect()} == {score}
    assert toxicity.score_toxicity(docs.limit(0), known).count() == 0


def test_rates():
    rates = toxicity.ToxicityFeatures({"insults": "idiot clown", "threats": "hurt"})
    found = rates("You IDIOT! a b c d e f g h i1diot cl-own. well-known")
    n = 16
    assert found[:3] == [1 / n, 0, 1 / n] and found[3] == 1 / n and found[4] == 1
    assert found[6] == 2 / n
    assert rates(None) == rates("") and len(rates("")) == len(found)
