"""Consumption jobs against brute force on small tables, for what SQL states only slowly or not at all."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import BASE_MS, meters, ms, received
from meterflow.operators import consumption
from meterflow.operators.asof import as_of_join
from meterflow.operators.totals import hourly_load

UTC = dt.timezone.utc


@pytest.mark.parametrize("segment_rows", [5, 1_000_000])
@pytest.mark.parametrize("before", [False, True])
def test_as_of_join(spark, segment_rows, before):
    random = np.random.default_rng(3)
    left = [(("a", "b", None)[i % 3], int(t) if i % 11 else None, i) for i, t in enumerate(random.integers(0, 60, 80))]
    right = [(("a", "b", None)[i % 3], int(t) if i % 7 else None, i) for i, t in enumerate(random.integers(10, 50, 60))]
    found = as_of_join(spark.createDataFrame(left, "k string, t long, i long"), spark.createDataFrame(right, "k string, u long, j long"),
                       ("k",), "t", "u", ("j",), before, segment_rows)
    want = {}
    for k, t, i in left:
        known = [(u, j) for kk, u, j in right if kk == k and None not in (t, u) and (u < t if before else u <= t)]
        want[i] = max(known) if known else None
    assert {r.i: r.latest and (r.latest.u, r.latest.j) for r in found.collect()} == want


def brute_peaks(rows):
    """The highest of all spans that start on a day with a reading, minute by minute."""
    by_tag = defaultdict(list)
    for _, _, tag, value, t, _, seq in rows:
        if t is not None and value is not None and value == value:
            by_tag[tag].append((t, seq, value))
    out = {}
    for tag, found in by_tag.items():
        found.sort()
        steps = [(a[0], b[0], b[2] - a[2] if b[2] >= a[2] else b[2]) for a, b in zip(found, found[1:])]
        for day in {t // 86_400_000 for t, *_ in found}:
            peaks = []
            for start in range(day * 86_400_000, (day + 1) * 86_400_000, 60_000):
                end = start + 900_000
                peaks.append(sum(n * (start <= a < end) if a == b else n * max(0, min(b, end) - max(a, start)) / (b - a) for a, b, n in steps))
            out[tag, dt.date(1970, 1, 1) + dt.timedelta(days=day)] = peaks
    return out


def test_peak_demand(spark):
    random = np.random.default_rng(5)
    rows = [("d", "TOTAL", "x", 0.0, ms(36_000), received(0), 0), ("d", "TOTAL", "x", 30.0, ms(37_800), received(0), 1),
            ("d", "TOTAL", "x", 60.0, ms(38_400), received(0), 2)]
    value = 0.0
    for i in range(60):
        value = value + random.exponential(5) if i % 17 else random.uniform(-3, 3)
        at = ms(int(random.integers(0, 3 * 86_400)) // 400 * 400 + (i % 3) * 0.5)
        rows.append(("d", "TOTAL", None if i % 2 else "y", float(value), at, received(0), 10 + i))
    rows += [("d", "TOTAL", "y", None, ms(5), received(0), 90), ("d", "TOTAL", "y", 5.0, None, received(0), 91), ("d", "TOTAL", "one", 5.0, ms(5), received(0), 92)]
    want = brute_peaks(rows)
    found = consumption.peak_demand(meters(spark, rows)).withColumn("peak_start", F.unix_seconds("peak_start")).collect()
    assert {(r.tag, r.day) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        peaks = want[r.tag, r.day]
        assert r.peak == pytest.approx(max(peaks), abs=1e-9)
        assert peaks[r.peak_start % 86_400 // 60] == pytest.approx(r.peak, abs=1e-9)
    x = next(r for r in found if r.tag == "x")
    assert (x.peak, x.peak_start) == (35.0, BASE_MS // 1000 + 10 * 3600 + 25 * 60)


def test_peak_demand_orders_its_readings_once(spark, scratch):
    rows = [("d", "TOTAL", f"x{i % 5}", float(i), ms(i * 40), received(0), i) for i in range(500)]
    meters(spark, rows).write.parquet(f"{scratch}/readings")
    found = consumption.peak_demand(spark.read.parquet(f"{scratch}/readings"))
    assert len(found.collect()) == 5
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert sum("Window [" in line and "row_number()" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("segment_rows", [5, 1_000_000])
def test_as_of_join_sized_by_other_rows(spark, segment_rows):
    left = spark.range(60).select((F.col("id") % 2).alias("k"), F.col("id").alias("timestamp"))
    right = spark.range(0, 60, 7).select((F.col("id") % 2).alias("k"), F.col("id").alias("timestamp"))
    found = as_of_join(left, right, ("k",), segment_rows=segment_rows, sized_by=left).collect()
    assert {r.timestamp: r.latest and r.latest.timestamp for r in found} == {
        t: max((u for u in range(0, t + 1, 7) if u % 2 == t % 2), default=None) for t in range(60)}


def test_billed_and_actual(spark):
    at = lambda h, m, day=0: ms(day * 86_400 + h * 3600 + m * 60)
    got = lambda h, m, day=0: received(day * 86_400 + h * 3600 + m * 60)
    rows = [("d", "n", "a", 100.0, at(10, 0), got(10, 0), 1), ("d", "n", "a", 130.0, at(20, 0), got(20, 0), 2),
            ("d", "n", "a", 150.0, at(23, 50), got(0, 20, 1), 3), ("d", "n", "a", 160.0, at(1, 0, 1), got(1, 0, 1), 4),
            ("d", "n", "late", 5.0, at(1, 0), got(1, 0, 2), 5)]
    found = {(r.tag, r.day.day): tuple(r)[2:] for r in consumption.billing_corrections(meters(spark, rows)).collect()}
    assert found == {("a", 1): (30.0, 50.0, 1), ("a", 2): (10.0, 10.0, 0), ("late", 1): (0.0, 0.0, 1)}


def loads(spark, hours, tag="a"):
    """Made-up hourly loads, with a partial hour at each end."""
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(tag, start + dt.timedelta(hours=i), float(x), 1) for i, x in enumerate([99, *hours, 99])]
    return spark.createDataFrame(rows, "tag string, hour_start timestamp, consumption double, readings long")


def test_level_shifts(spark):
    x = consumption.level_shifts(loads(spark, [5, 6, 5, 20, 22])).withColumn("shift_hour", F.hour("shift_hour")).collect()
    assert [(r.tag, r.shift_hour, r.after, r.hours) for r in x] == [("a", 4, 21.0, 5)] and x[0].before == pytest.approx(16 / 3)
    for steady in ([7.0] * 6, [1.0], [], [100, 104, 100, 104]):
        assert consumption.level_shifts(loads(spark, steady)).count() == 0
    tied = consumption.level_shifts(loads(spark, [0.3, 0.9, 0.3])).withColumn("hour", F.hour("shift_hour")).first()
    assert tied.hour == 2


def test_load_shapes_and_their_clusters(spark):
    random = np.random.default_rng(2)
    rows, seq = [], 0
    for meter in range(40):
        value, busy = 0.0, (3, 9, 15, 21)[meter % 4]
        for hour in range(49):
            rows.append(("d", "TOTAL", f"m{meter}.total ", value * 10 ** (meter % 3), ms(hour * 3600), received(0), seq := seq + 1))
            value += random.uniform(8, 10) if hour % 24 == busy else random.uniform(0, 0.1)
    rows.append(("d", "FLOW_RATE", "other", 5.0, ms(0), received(0), 9999))
    shapes = consumption.load_shapes(hourly_load(meters(spark, rows)))
    clustered, centres = consumption.cluster_shapes(shapes)
    found = {int(r.tag[1:].split(".")[0]): r for r in clustered.collect()}
    assert set(found) == set(range(40)) and centres.count() == 4
    assert len({(i % 4, r.cluster) for i, r in found.items()}) == 4
    centre = {r.cluster: np.array(r.centre) for r in centres.collect()}
    assert all(r.distance == pytest.approx(np.linalg.norm(np.array(r["shape"]) - centre[r.cluster])) for r in found.values())
    few, centres = consumption.cluster_shapes(shapes.limit(2))
    assert few.count() == centres.count() == 2
    assert consumption.cluster_shapes(shapes.limit(0))[0].count() == 0


def brute_bills(rows):
    """Per tag and day: consumption known at the day's end, consumption now and readings that came later."""
    day_of = lambda t: t // 86_400_000
    arrived = lambda r: int(r[5].timestamp() * 1000)

    def use(found, day):
        found = sorted(found, key=lambda r: (r[4], r[6]))
        steps = [(b[4], b[3] - a[3] if b[3] >= a[3] else b[3]) for a, b in zip(found, found[1:])]
        return sum(n for t, n in steps if day_of(t) == day)

    out = {}
    for tag in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == tag]
        for day in {day_of(r[4]) for r in mine}:
            known = [r for r in mine if day_of(arrived(r)) <= day]
            billed = use(known, day) if any(day_of(r[4]) == day for r in known) else 0
            late = sum(day_of(r[4]) == day < day_of(arrived(r)) for r in mine)
            out[tag, dt.date(1970, 1, 1) + dt.timedelta(days=day)] = (billed, use(mine, day), late)
    return out


def test_bills_with_many_late_readings(spark, capsys):
    random = np.random.default_rng(8)
    rows = []
    for i in range(160):
        at = ms(int(random.integers(0, 5 * 86_400)))
        delay = int(random.choice([1, 40_000, 200_000])) * 1000
        rows.append(("d", "TOTAL", None if i % 3 else "x", float(random.integers(0, 90)), at, dt.datetime.fromtimestamp((at + delay) / 1000, UTC), i))
    bills = consumption.billing_corrections(meters(spark, rows))
    got = {(r.tag, r.day): (r.billed, r.actual, r.late_readings) for r in bills.collect()}
    assert got == brute_bills(rows)
    bills.explain()
    plan = capsys.readouterr().out
    sums = [line for line in plan.splitlines() if "sum(increment" in line]
    # Sorting all readings once more to sum them up takes memory that grows with the table.
    assert sums and not any("SortAggregate" in line for line in sums)
