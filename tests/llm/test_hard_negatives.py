"""Hard negatives against a plain comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm.hard_negatives import RingTree, mine_hard_negatives
from meterflow.llm.shards import Best, Queries, Vectors

SCHEMA = "vec_id long, embedding array<double>, label int, row string"


def brute_force(rows, positives=5, negatives=10):
    x = {i: (np.floor(256 * np.array(v)), label) for i, v, label, _ in rows
         if v is not None and label is not None and None not in v and np.isfinite(v).all()}
    out = []
    for a in (i for i in x if i % 10 == 0):
        scores = sorted((-int(x[a][0] @ v), i) for i, (v, _) in x.items() if i != a)
        for p, positive in [s for s in scores if x[s[1]][1] == x[a][1]][:positives]:
            fits = [s for s in scores if x[s[1]][1] != x[a][1] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [50, 8192])
def test_all_windows(spark, shard_rows):
    random = np.random.default_rng(7)
    centres = random.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + random.normal(size=6) * 0.5).tolist(), int(random.integers(3)), "clash") for i in range(600)]
    # Repeated vectors, and made-up odd ones.
    rows[100:130] = [(i, rows[0][1], i % 3, None) for i in range(100, 130)]
    rows[200:206] = [(200, None, 1, None), (201, [1.0, None], 1, None), (202, [float("nan")] * 6, 1, None), (203, [float("inf")] * 6, 1, None),
                     (204, [1.0] * 6, None, None), (205, [0.0] * 6, 1, None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, shard_rows=shard_rows)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(None, [1.0, 0.0], 1, None), (10, [1.0, 0.0], 1, None), (7, [0.5, 0.0], 2, None), (7, [0.5, 0.0], 2, None), (None, [0.5, 0.0], 2, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 10).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(10, None, i, n, 65536, 32768) for i, n in ((1, 7), (2, 7), (3, None))]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_subtrees_are_skipped():
    random = np.random.default_rng(1)
    x = np.floor(256 * (random.normal(size=(20, 8)).repeat(400, 0) + 0.05 * random.normal(size=(8000, 8))))
    n = np.arange(8000)
    tree = RingTree(Vectors(x, n, n, n % 2))
    compared = []
    tree._compare, compare = lambda rows, at, *rest: (compared.append(len(rows) * len(at)), compare(rows, at, *rest)), tree._compare
    queries = Queries(n[:50], x[:50], n[:50], n[:50] % 2, np.full(50, -np.inf), np.full(50, np.inf))
    tree.search(queries, Best(queries, 5), True)
    assert sum(compared) < 0.5 * 50 * 8000
