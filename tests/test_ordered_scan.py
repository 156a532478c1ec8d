"""Scan-based operators against brute force, with segments small enough that most carries cross them."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import counters, meters, ms, received
from meterflow.operators.ordered import adaptive_buckets, ordered_scan
from meterflow.operators import totals, words
from meterflow.operators.asof import as_of_join
from meterflow.operators.ordered import ordered_scan, time_bucket


def random_rows(seed, n, keys=("a", "b", None)):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.randrange(0, 400) * 250          # many ties on time, broken by seq
        rows.append((rnd.choice(keys), float(rnd.randrange(-20, 60)), t, i))
    return rows


@settings(max_examples=12, deadline=None)
@given(st.integers(0, 10 ** 6), st.integers(1, 60), st.sampled_from([None, 1, 250, 1000, 10_000]))
def test_prev_next_and_running_match_brute_force(spark, seed, n, width):
    rows = random_rows(seed, n)
    df = spark.createDataFrame(rows, "k string, v double, t long, seq long")
    # width None: segments sized per key to about three rows
    bucket = None if width is None else time_bucket("t", width)
    out = ordered_scan(df, ["k"], ["t", "seq"], bucket, values=["v"], segment_rows=3,
                       step=lambda cur, prev, has_prev: cur["v"] * 2 + (F.coalesce(prev["v"], F.lit(0.0))),
                       with_next=True).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3])):
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for k, rs in by_key.items():
        run = 0.0
        for i, r in enumerate(rs):
            prev = rs[i - 1][1] if i else None
            run += r[1] * 2 + (prev or 0.0)
            want[r[3]] = (prev, rs[i + 1][1] if i + 1 < len(rs) else None, i > 0, i + 1 < len(rs), run)
    got = {r["seq"]: (r["prev_v"], r["next_v"], r["has_prev"], r["has_next"], r["running"]) for r in out}
    assert set(got) == set(want)
    for s, g in got.items():
        w = want[s]
        assert g[:4] == w[:4] and math.isclose(g[4], w[4], abs_tol=1e-9)


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10 ** 6), st.integers(1, 50))
def test_idle_reports_match_brute_force(spark, seed, n):
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rnd.choice([1, 5, 59, 60, 61, 200]) * 1000
        rows.append((rnd.choice(["m", "n"]), float(rnd.randrange(0, 9)), ms(t / 1000), received(i), i))
    got = sorted((r["name"], r["count"], r["report_time"]) for r in
                 totals.idle_reports(counters(spark, rows), segment_ms=rnd.choice([1000, 60_000, 10 ** 9])).collect())
    want = []
    for name in ("m", "n"):
        rs = [r for r in rows if r[0] == name]
        for i, r in enumerate(rs):
            count = rs[0][1] + i
            if i + 1 == len(rs) or rs[i + 1][2] - r[2] > 60_000:
                want.append((name, count, r[2] + 60_000))
    assert got == sorted(want)



@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10 ** 6))
def test_running_word_count_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    vocab = ["a", "b", "c", "dd", "_e", "f1"]
    lines = [(i, " ".join(rnd.choice(vocab) for _ in range(rnd.randrange(0, 6))) + rnd.choice(["", ",", " !"]))
             for i in range(rnd.randrange(1, 40))]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = sorted((r["line_id"], r["position"], r["word"], r["count"])
                 for r in words.running_word_count(df, segment_lines=rnd.choice([1, 3, 100])).collect())
    seen, want = {}, []
    for line_id, text in lines:
        for pos, w in enumerate(text.split()):
            w = w.strip(",!")
            if not w:
                continue
            seen[w] = seen.get(w, 0) + 1
            want.append((line_id, pos, w, seen[w]))
    assert got == sorted(want)


def test_drops_across_many_segments(spark):
    rnd = random.Random(3)
    rows = [("d", "T", rnd.choice(["d.T", None]), float(rnd.randrange(0, 50)), ms(i), received(i), i) for i in range(300)]
    got = sorted(r["seq"] for r in totals.drops(meters(spark, rows), keys=("tag",), segment_ms=1000).collect())
    want = []
    for tag in ("d.T", None):
        rs = [r for r in rows if r[2] == tag]
        want += [r[6] for i, r in enumerate(rs) if i and r[3] < rs[i - 1][3]]
    assert got == sorted(want)


def test_a_hot_key_is_spread_whatever_its_times(spark):
    """One meter holds all rows but a few, with stray times; no join is broadcast."""
    times = [-(10 ** 15), 0, *(1_700_000_000_000 + i * 7 for i in range(20_000)), 253_402_300_000_000, 10 ** 17]
    df = spark.createDataFrame([("hot", float(i % 50), t, i) for i, t in enumerate(times)] + [("cold", 1.0, 5, -1)],
                               "name string, value double, timestamp long, seq long").repartition(4)
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cut = adaptive_buckets(df, ["name"], "timestamp", segment_rows=1000).withColumn("task", F.spark_partition_id())
        assert cut.filter("name = 'hot'").groupBy("_scan_bucket").count().agg(F.max("count")).first()[0] <= 1500
        assert cut.filter("name = 'hot'").select("task").distinct().count() == 8
        got = ordered_scan(df, ["name"], ["timestamp", "seq"], values=["value"], segment_rows=1000)
        rows = {r["seq"]: r["prev_value"] for r in got.collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert rows == {-1: None, 0: None} | {i: float((i - 1) % 50) for i in range(1, len(times))}


def test_keys_that_fit_one_segment_are_not_summarised(spark):
    """Their rows are read and sorted once; nothing is left to join when no key was cut."""
    rows = [(k, float(v), t, t) for k in ("a", "", None) for t, v in enumerate((-3, 5, 2, 7))]
    df = spark.createDataFrame(rows, "k string, v double, t long, seq long")

    def scan(segment_rows):
        out = ordered_scan(df, ["k"], ["t", "seq"], values=["v"], segment_rows=segment_rows, with_next=True,
                           step=lambda cur, prev, has_prev: F.when(has_prev, prev["v"]).otherwise(cur["v"]))
        found = {(r["k"], r["t"]): r for r in out.collect()}
        return found, out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

    whole, plan = scan(4)
    assert "Join" not in plan.replace("BroadcastHashJoin", "")
    cut, plan = scan(1)
    assert "SortMergeJoin" in plan
    assert whole == cut and [whole[None, t]["running"] for t in range(4)] == [-3.0, -6.0, -1.0, 1.0]


def joins_without_segments(spark, df):
    """Joins in the plan of ``df`` that bring all rows of a key into one task, if Spark broadcasts only what it is told to."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = [line for line in plan.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert lines
    return [line for line in lines if "_scan_bucket" not in line]


def test_join_by_time_alone_spreads_its_rows_by_segment(spark):
    left = spark.range(50).select(F.col("id").alias("timestamp"), "id")
    right = spark.range(50).select((F.col("id") * 3).alias("timestamp"), "id")
    found = as_of_join(left, right, order=("id",), segment_rows=4)
    assert joins_without_segments(spark, found) == []
    assert {r.id: r.latest.id for r in found.collect()} == {i: i // 3 for i in range(50)}


def test_totals_spread_a_name_by_segment(spark):
    readings = meters(spark, [("d", "T", "d.T", v, ms(i), received(i), i) for i, v in enumerate([100.0, 110.0, 5.0, 15.0])])
    total = totals.totalize(readings)
    assert joins_without_segments(spark, total) == []
    assert {r.seq: r.value for r in total.collect()} == {0: 100.0, 1: 110.0, 2: 10.0, 3: 20.0}
