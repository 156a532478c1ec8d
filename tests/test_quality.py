from helpers import meters, ms, received
from meterflow.operators import quality
from meterflow.operators.cleaning import dedupe_readings


def test_late_boundary(spark):
    rows = [("d", "T", "d.T", 1.0, ms(100), received(1), 1),
            ("d", "T", "d.T", 1.0, ms(95), received(2), 2),       # exactly 5000 ms behind: late
            ("d", "T", "d.T", 1.0, ms(95.001), received(3), 3),   # 4999 ms behind: on time
            ("e", "T", "e.T", 1.0, None, received(4), 4),          # no time: ignored
            ("e", "T", None, 1.0, ms(10), received(5), 5)]         # far behind, other device
    got = sorted((r["seq"], r["behind_ms"]) for r in quality.late_readings(meters(spark, rows)).collect())
    assert got == [(2, 5000), (5, 90000)]
    # one-microsecond delivery segments give the same answer
    got = sorted((r["seq"], r["behind_ms"]) for r in
                 quality.late_readings(meters(spark, rows), segment_us=1).collect())
    assert got == [(2, 5000), (5, 90000)]


def test_dedupe_null_and_nan_copies(spark):
    nan = float("nan")
    rows = [("d", "T", None, nan, ms(1), received(1), 5),
            ("d", "T", None, nan, ms(1), received(2), 3),
            ("d", "T", "d.T", None, ms(1), received(3), 7),
            ("d", "T", "d.T", None, ms(1), received(4), 8),
            ("d", "T", "d.T", 2.0, ms(1), received(5), 9)]
    kept = dedupe_readings(meters(spark, rows))
    assert sorted(r["seq"] for r in kept.collect()) == [3, 7, 9]
    assert sorted(r["seq"] for r in dedupe_readings(kept).collect()) == [3, 7, 9]


def test_quality_report_counts(spark):
    nan = float("nan")
    rows = [("d", "T", "d.T", 1.0, ms(100), received(1), 1),
            ("d", "T", "d.T", 1.0, ms(100), received(2), 2),
            ("d", "T", "x.T", nan, ms(50), received(3), 3),
            ("d", "T", None, None, None, received(4), 4),
            ("e", "T", "e.T", 2.0, ms(1), received(5), 5)]
    r = {x["device_id"]: x.asDict() for x in quality.quality_report(meters(spark, rows)).collect()}
    assert r["d"] == {"device_id": "d", "rows": 4, "null_values": 1, "nan_values": 1, "null_timestamps": 1,
                      "null_tags": 1, "tag_mismatches": 1, "copies": 1, "late": 1}
    assert r["e"]["late"] == 1 and r["e"]["copies"] == 0


def test_name_variants(spark):
    rows = [("d", n, "t", 1.0, ms(1), received(1), i) for i, n in
            enumerate(["TOTAL", "TOTAL", "total", "TOTAL ", "\tTotal", "FLOW", "PRESSURE", "pressure"])]
    got = sorted((r["canonical"], r["name"], r["rows"]) for r in quality.name_variants(meters(spark, rows)).collect())
    assert got == [("PRESSURE", "PRESSURE", 1), ("PRESSURE", "pressure", 1), ("TOTAL", "\tTotal", 1),
                   ("TOTAL", "TOTAL", 2), ("TOTAL", "TOTAL ", 1), ("TOTAL", "total", 1)]


def test_copies_are_combined_in_parts_of_bounded_size(spark):
    """Rows are dealt out evenly before the first aggregate, which holds every row that is no copy."""
    plan = dedupe_readings(meters(spark, []).repartition(1))._jdf.queryExecution().executedPlan().toString()
    first = plan.rindex("partial_min")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan[first:]
