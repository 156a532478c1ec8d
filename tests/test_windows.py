import random

from helpers import counters, meters, ms, received, sensors
from meterflow.operators import windows
from meterflow.operators.cleaning import clean_readings


def f4(spark):
    rows = [("a", ms(0), 10.0), ("a", ms(4.999), 14.0), ("a", ms(5), 8.0), ("a", ms(14.999), 12.0),
            ("a", ms(15), 20.0), ("b", ms(1), -3.0),
            ("b", ms(2), float("nan")), ("b", None, -50.0), ("c", ms(3), None)]
    rows = [(i, t, v, received(0), n) for n, (i, t, v) in enumerate(rows)]
    return clean_readings(sensors(spark, rows), value="temperature")


def rel(x):
    return x - 1704067200000


def test_window_edges(spark):
    df = f4(spark)
    mins = sorted((r["id"], rel(r["window_end"]), r["min_temperature"]) for r in windows.window_min(df).collect())
    assert mins == [("a", 15000, 8.0), ("a", 30000, 20.0), ("b", 15000, -3.0)]
    avgs = sorted((r["id"], rel(r["window_end"]), r["avg_temperature"], r["rows"]) for r in windows.window_avg(df).collect())
    assert avgs == [("a", 15000, 11.0, 4), ("a", 30000, 20.0, 1), ("b", 15000, -3.0, 1)]
    mm = sorted((r["id"], rel(r["window_end"]), r["min_temperature"], r["max_temperature"])
                for r in windows.window_min_max(df).collect())
    assert mm == [("a", 5000, 10.0, 14.0), ("a", 10000, 8.0, 8.0), ("a", 15000, 12.0, 12.0),
                  ("a", 20000, 20.0, 20.0), ("b", 5000, -3.0, -3.0)]


def test_steady_counter_snapshot(spark):
    rows = [("FLW00.FLOW_TOTAL", 1020.0 + 20 * t, ms(t), received(t), t) for t in range(120)]
    df = clean_readings(counters(spark, rows))
    got = sorted((rel(r["window_end"]), r["label"], r["value"], r["rows"])
                 for r in windows.counter_snapshot(df).collect())
    assert got == [(60000, "CUMULATIVE", 1020.0, 60), (120000, "CUMULATIVE", 2220.0, 60)]


def test_window_delta_and_balance(spark):
    values = [100, 110, 120, 130, 140, 110, 120, 160]
    rows = [("m", "TOTAL", "m.TOTAL", float(v), ms(15 * i), received(i), i) for i, v in enumerate(values)]
    df = clean_readings(meters(spark, rows))
    deltas = windows.window_delta(df, keys=("tag",))
    got = sorted((rel(r["window_end"]), r["delta"], r["cumulative"])
                 for r in windows.cumulative_window_delta(deltas, keys=("tag",)).collect())
    assert got == [(60000, 30.0, 10030.0), (120000, 20.0, 10050.0)]


def test_percentiles_within_rank_error(spark):
    rnd = random.Random(7)
    rows = []
    for n, sensor in enumerate(["s1", "s2"]):
        for i in range(800 if sensor == "s1" else 37):
            rows.append((sensor, ms(rnd.uniform(0, 3599)), round(rnd.gauss(65, 15), 3), received(0), len(rows)))
    df = clean_readings(sensors(spark, rows), value="temperature")
    for r in windows.window_percentiles(df).collect():
        xs = sorted(t for s, _, t, _, _ in rows if s == r["id"])
        n = len(xs)
        assert r["rows"] == n
        for p, q in ((r["p50"], 0.5), (r["p95"], 0.95)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == p]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_tags_per_hour(spark):
    rows = [(f"d{i % 50}", "T", f"d{i % 50}.T", 1.0, ms(i), received(i), i) for i in range(3600 * 2)]
    rows.append(("x", "T", None, 1.0, ms(5), received(5), 10 ** 6))
    df = meters(spark, rows).filter("tag is not null")
    got = sorted((str(r["hour_start"]), r["tags"]) for r in windows.distinct_per_hour(df).collect())
    assert [t for _, t in got] == [50.0, 50.0]
