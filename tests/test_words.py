from collections import Counter
import re

from pyspark.sql import functions as F

from meterflow.functions import tokens
from meterflow.operators import words

VERSE = ["To be, or not to be,--that is the question:--",
         "Whether 'tis nobler in the mind to suffer",
         "The slings and arrows of outrageous fortune",
         "Or to take arms against a sea of troubles,"]


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_tokens_edge_cases(spark):
    cases = {"a b,": ["a", "b"], ",a": ["", "a"], "": [""], "--": [], "Größe é_x": ["gr", "e", "_x"],
             "  Tab\tand  double": ["", "tab", "and", "double"], "x.y_z 42": ["x", "y_z", "42"]}
    df = spark.createDataFrame([(k,) for k in cases], "value string").select("value", tokens("value").alias("t"))
    assert {r["value"]: r["t"] for r in df.collect()} == cases


def brute_tokens(line):
    low = line.lower()
    runs = re.findall(r"[A-Za-z0-9_]+", low, flags=re.ASCII)
    if low == "" or (re.match(r"[^A-Za-z0-9_]", low) and runs):
        return [""] + runs
    return runs


def test_verse_word_count(spark):
    counts = {r["word"]: r["count"] for r in words.word_count(lines(spark, VERSE), keep_empty=True).collect()}
    assert sum(counts.values()) == 34 and len(counts) == 26
    assert counts["to"] == 4 and counts["the"] == 3 and counts["be"] == 2 and counts["of"] == 2 and counts["or"] == 2


def test_running_count_and_top_words(spark):
    df = lines(spark, ["a a", "a", ",b", "", "B b c"])
    got = [(r["line_id"], r["position"], r["word"], r["count"])
           for r in words.running_word_count(df, segment_lines=1).orderBy("line_id", "position").collect()]
    assert got == [(0, 0, "a", 1), (0, 1, "a", 2), (1, 0, "a", 3), (2, 1, "b", 1), (4, 0, "b", 2),
                   (4, 1, "b", 3), (4, 2, "c", 1)]
    top = [(r["rank"], r["word"], r["count"]) for r in words.top_words(df, 2).collect()]
    assert top == [(1, "a", 3), (2, "b", 3)]


def test_text_lines_against_a_plain_tokenizer(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    local = [(r["line_id"], r["value"]) for r in df.collect()]
    want = Counter(t for _, v in local for t in brute_tokens(v))
    got = {r["word"]: r["count"] for r in words.word_count(df, keep_empty=True).collect()}
    assert got == dict(want)
    est = words.approx_distinct_words(df).first()["distinct_words"]
    exact = len([w for w in want if w])
    assert abs(est - exact) <= 0.02 * exact


def test_frequent_words_bounds(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/text_lines.parquet")
    true = Counter(t for r in df.collect() for t in brute_tokens(r["value"]) if t)
    n = sum(true.values())
    got = {r["word"]: r["est_count"] for r in words.frequent_words(df).collect()}
    assert all(w in got for w, c in true.items() if c >= 0.001 * n)
    assert all(true[w] >= 0.0008 * n and abs(c - true[w]) <= 0.0002 * n for w, c in got.items())
