import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import meters, ms, received
from meterflow.operators import totals

CASES = {
    "reset": [100, 110, 120, 5, 15],
    "reset_to_zero": [100, 0, 10],
    "flat": [7, 7, 7],
    "negative_start": [-5, -5, 3],
    "starts_over": [1020, 1040, 1020, 1040],
}
ADD_READING = {
    "reset": [100, 110, 120, 10, 20],
    "reset_to_zero": [100, 0, 10],
    "flat": [7, 7, 7],
    "negative_start": [-10, -10, -2],
    "starts_over": [1020, 1040, 2040, 2060],
}
RESTART = {
    "reset": [100, 110, 120, 125, 135],
    "reset_to_zero": [100, 100, 110],
    "flat": [7, 7, 7],
    "negative_start": [-5, -5, 3],
    "starts_over": [1020, 1040, 2060, 2080],
}


def case_rows():
    rows, seq = [], 0
    for name, values in CASES.items():
        for i, v in enumerate(values):
            rows.append(("dev", name, f"dev.{name}", float(v), ms(i), received(i), seq))
            seq += 1
    return rows


def totals_by_name(spark, rule, segment_ms=60_000):
    df = totals.totalize(meters(spark, case_rows()), keys=("name",), rule=rule, segment_ms=segment_ms)
    out = {}
    for r in df.orderBy("seq").collect():
        out.setdefault(r["name"], []).append(r["value"])
    return out


def test_add_reading_rule_cases(spark):
    assert totals_by_name(spark, "add_reading") == {k: [float(x) for x in v] for k, v in ADD_READING.items()}


def test_restart_rule_cases(spark):
    assert totals_by_name(spark, "restart") == {k: [float(x) for x in v] for k, v in RESTART.items()}


def test_segments_of_one_millisecond_give_the_same_totals(spark):
    # every reading in its own segment: all carries go through the summary
    assert totals_by_name(spark, "add_reading", segment_ms=1) == {k: [float(x) for x in v] for k, v in ADD_READING.items()}
    assert totals_by_name(spark, "restart", segment_ms=1) == {k: [float(x) for x in v] for k, v in RESTART.items()}


def test_unusable_rows_are_dropped_and_ties_break_on_seq(spark):
    rows = [
        ("d", "T", "d.T", 10.0, ms(0), received(0), 1),
        ("d", "T", "d.T", None, ms(1), received(1), 2),
        ("d", "T", "d.T", float("nan"), ms(2), received(2), 3),
        ("d", "T", "d.T", 50.0, None, received(3), 4),
        ("d", "T", "d.T", 4.0, ms(5), received(5), 6),
        ("d", "T", "d.T", 20.0, ms(5), received(5), 5),
    ]
    got = [(r["seq"], r["value"]) for r in totals.totalize(meters(spark, rows)).orderBy("seq").collect()]
    # order: seq 1 (10), seq 5 (20), seq 6 (4, a drop) -> 10, 20, 4 + 4
    assert got == [(1, 10.0), (5, 20.0), (6, 8.0)]


def loop_total(values, rule):
    total, prev, out = 0.0, None, []
    for v in values:
        if rule == "add_reading":
            p = 0.0 if prev is None else prev
            total += v - p + (v if v < p else 0.0)
        else:
            total += v if prev is None else (v - prev if v >= prev else v)
        prev = v
        out.append(total)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=200), min_size=1, max_size=40),
       st.sampled_from(["add_reading", "restart"]),
       st.sampled_from([1, 3_000, 60_000]))
def test_totals_equal_a_plain_loop(spark, values, rule, segment_ms):
    rows = [("d", "X", "d.X", float(v), ms(i * 1.5), received(i), i) for i, v in enumerate(values)]
    got = [r["value"] for r in totals.totalize(meters(spark, rows), rule=rule, segment_ms=segment_ms)
           .orderBy("seq").collect()]
    want = loop_total([float(v) for v in values], rule)
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, want)) and len(got) == len(want)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=30))
def test_rising_non_negative_input_is_unchanged(spark, steps):
    values, v = [], 0
    for s in steps:
        v += s
        values.append(float(v))
    rows = [("d", "X", "d.X", x, ms(i), received(i), i) for i, x in enumerate(values)]
    got = [r["value"] for r in totals.totalize(meters(spark, rows)).orderBy("seq").collect()]
    assert got == values


def test_idle_reports(spark):
    from helpers import counters
    rows = [("m", 5.0, ms(0), received(0), 1), ("m", 9.0, ms(10), received(10), 2),
            ("m", 1.0, ms(70), received(70), 3), ("m", 7.0, ms(200), received(200), 4),
            ("n", 3.0, ms(0), received(0), 5), ("n", None, ms(1), received(1), 6)]
    got = sorted((r["name"], r["count"], r["report_time"]) for r in
                 totals.idle_reports(counters(spark, rows), segment_ms=1000).collect())
    assert got == [("m", 7.0, ms(130)), ("m", 8.0, ms(260)), ("n", 3.0, ms(60))]


def test_drops_rises_and_daily_consumption(spark):
    vals = [100, 110, 120, 5, 15]
    rows = [("d", "T", "d.T", float(v), ms(i * 40_000), received(i), i) for i, v in enumerate(vals)]
    rows.append(("d", "T", None, 3.0, ms(1), received(1), 99))
    df = meters(spark, rows)
    d = totals.drops(df, keys=("tag",)).collect()
    assert [(r["tag"], r["previous_value"], r["value"]) for r in d] == [("d.T", 120.0, 5.0)]
    days = {(r["tag"], str(r["day"])): (r["consumption"], r["readings"])
            for r in totals.daily_consumption(df, keys=("tag",)).collect()}
    # 100 -> 110 -> 120 on day 1 (20), then 5 (drop) on day 2 and 15
    assert days[("d.T", "2024-01-01")] == (20.0, 3)
    assert days[("d.T", "2024-01-02")] == (5.0 + 10.0, 2)
    assert days[(None, "2024-01-01")] == (0.0, 1)


def test_hourly_load_fills_reporting_gaps(spark):
    hour = 3600
    rows = [("d", "N", tag, value, ms(at * hour), received(0), i) for i, (tag, value, at) in enumerate([
        ("a", 100.0, 10.5), ("a", 140.0, 12.5), ("a", 7.0, 12.5), ("a", 8.0, 14), (None, 3.0, 1.25), (None, 4.0, 2000.25)])]
    found = {(r.tag, (r.hour_start - received(0).replace(tzinfo=None)).total_seconds() / hour): (r.consumption, r.readings)
             for r in totals.hourly_load(meters(spark, rows)).collect()}
    assert {k[1]: v for k, v in found.items() if k[0]} == {
        10: (10.0, 1), 11: (20.0, 0), 12: (17.0 + 1 / 3, 2), 13: (pytest.approx(2 / 3), 0), 14: (0.0, 1)}
    gap = [v for k, v in found.items() if k[0] is None]
    assert len(gap) == 2000 and sum(c for c, _ in gap) == pytest.approx(1.0) and sum(n for _, n in gap) == 2
