import json
import os
from collections import Counter
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import meters, ms, received, write_parts
from meterflow import schemas
from meterflow.operators import windows
from meterflow.sinks.outputs import KeyedLog
from meterflow.sources import read_table
from meterflow.sources.messages import parse_messages
from meterflow.streaming import jobs
from meterflow.streaming.processors import IdleCountProcessor


def stream(spark, folder, table):
    return read_table(spark, folder, table, stream=True, max_files_per_trigger=1)


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def loop_totals(rows):
    """The add-reading rule per name, rows already in processing order: {seq: total}."""
    state, out = {}, {}
    for r in rows:
        total, prev = state.get(r[1], (0.0, 0.0))
        v = r[3]
        total += v - prev + (v if v < prev else 0.0)
        state[r[1]] = (total, v)
        out[r[6]] = total
    return out


def meter_parts():
    seq = iter(range(1000))
    reset = [100, 110, 120, 5, 15]
    part1 = [("d1", "TOTAL", "d1.TOTAL", float(v), ms(i), received(i), next(seq)) for i, v in enumerate(reset[:3])]
    part1.append(("d2", "FLOW", "d2.FLOW", -5.0, ms(1), received(1), next(seq)))
    part2 = [("d1", "TOTAL", "d1.TOTAL", float(v), ms(3 + i), received(3 + i), next(seq)) for i, v in enumerate(reset[3:])]
    part2 += [("d2", "FLOW", "d2.FLOW", -5.0, ms(5), received(5), next(seq)),
              ("d2", "FLOW", "d2.FLOW", float("nan"), ms(6), received(6), next(seq))]
    part3 = [("d2", "FLOW", "d2.FLOW", 3.0, ms(7), received(7), next(seq)),
             ("d3", "TOTAL", "d3.TOTAL", 50.0, None, received(8), next(seq)),
             ("d3", "TOTAL", "d3.TOTAL", 40.0, ms(9), received(9), next(seq))]
    return part1, part2, part3


def test_totalize_stream_survives_restart(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    p1, p2, p3 = meter_parts()
    write_parts(src, "meter_readings", [p1, p2], schemas.METER_READINGS)
    run(jobs.totalize_to_table(stream(spark, src, "meter_readings"), out, ckpt))
    write_parts(src, "meter_readings", [p3], schemas.METER_READINGS)
    run(jobs.totalize_to_table(stream(spark, src, "meter_readings"), out, ckpt))
    got = {r["seq"]: r["value"] for r in spark.read.parquet(f"{out}/rows").collect()}
    kept = [r for r in p1 + p2 + p3 if r[4] is not None and r[3] == r[3]]
    assert len(spark.read.parquet(f"{out}/rows").collect()) == len(kept)
    assert got == loop_totals(sorted(kept, key=lambda r: (r[5], r[6])))


def test_cumulative_analytic_delivers_every_row_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    p1, p2, p3 = meter_parts()
    acc = spark.sparkContext.accumulator(0)
    write_parts(src, "meter_readings", [p1, p2], schemas.METER_READINGS)
    run(jobs.cumulative_analytic(stream(spark, src, "meter_readings"), out, ckpt, sink=jobs.CountingSink(acc),
                                 printed=False))
    write_parts(src, "meter_readings", [p3], schemas.METER_READINGS)
    run(jobs.cumulative_analytic(stream(spark, src, "meter_readings"), out, ckpt, sink=jobs.CountingSink(acc),
                                 printed=False))
    rows = spark.read.parquet(f"{out}/rows").collect()
    kept = [r for r in p1 + p2 + p3 if r[4] is not None and r[3] == r[3]]
    assert len(rows) == len(kept) == acc.value
    got = {r["seq"]: r["value"] for r in rows}
    assert got == loop_totals(sorted(kept, key=lambda r: (r[4], r[6])))
    lines = [r["value"] for r in spark.read.text(f"{out}/lines").collect()]
    assert len(lines) == len(rows)
    parsed = sorted((n, float(v), int(t)) for n, v, t in (line.rsplit(":", 2) for line in lines))
    assert parsed == sorted((r["name"], r["value"], r["timestamp"]) for r in rows)


def test_word_count_stream_survives_restart(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    parts = [[(0, "To be, or not"), (1, "")], [(2, ",to BE")], [(3, "Größe é_x"), (4, "to be")]]
    write_parts(src, "text_lines", parts[:2], schemas.TEXT_LINES)
    run(jobs.word_count_stream(stream(spark, src, "text_lines"), out, ckpt))
    write_parts(src, "text_lines", parts[2:], schemas.TEXT_LINES)
    run(jobs.word_count_stream(stream(spark, src, "text_lines"), out, ckpt))
    got = {r["word"]: r["count"] for r in KeyedLog(out, ["word"]).view(spark, ["word", "count"]).collect()}
    assert got == {"to": 3, "be": 3, "or": 1, "not": 1, "gr": 1, "e": 1, "_x": 1}


def test_snapshot_upsert_merges_late_corrections(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    p1 = [("m", 10.0, ms(1), received(1), 1), ("m", 12.0, ms(61), received(61), 2)]
    p2 = [("m", 5.0, ms(2), received(500), 3), ("n", 1.0, ms(3), received(501), 4)]
    p3 = [("m", 4.0, ms(59), received(900), 5), ("m", None, ms(5), received(901), 6)]
    write_parts(src, "counter_readings", [p1, p2], schemas.COUNTER_READINGS)
    run(jobs.snapshot_upsert(stream(spark, src, "counter_readings"), out, ckpt))
    write_parts(src, "counter_readings", [p3], schemas.COUNTER_READINGS)
    run(jobs.snapshot_upsert(stream(spark, src, "counter_readings"), out, ckpt))
    got = sorted((r["name"], r["window_end"] - ms(0), r["value"], r["rows"]) for r in
                 KeyedLog(out, ["name", "window_end"]).view(spark).collect())
    assert got == [("m", 60000, 4.0, 3), ("m", 120000, 12.0, 1), ("n", 60000, 1.0, 1)]


def test_window_min_stream_late_rows(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    files = [[(1, 10.0), (16, 20.0)], [(28, 30.0)], [(2, 5.0)], [(3, 1.0), (17, 2.0)], [(50, 40.0)]]
    n = iter(range(100))
    parts = [[("a", ms(t), v, received(0), next(n)) for t, v in f] for f in files]
    write_parts(src, "sensor_readings", parts, schemas.SENSOR_READINGS)
    run(jobs.windowed_to_table(stream(spark, src, "sensor_readings"), windows.window_min, out, ckpt,
                               "temperature", size="15 seconds"))
    got = sorted((r["window_end"] - ms(0), r["min_temperature"]) for r in spark.read.parquet(out).collect())
    assert got == [(15000, 5.0), (30000, 2.0)]


def test_late_rows_go_to_the_side_table(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    files = [[(1, 10.0), (16, 20.0)], [(28, 30.0)], [(2, 5.0)], [(3, 1.0), (17, 2.0)], [(50, 40.0)]]
    n = iter(range(100))
    parts = [[("a", ms(t), v, received(0), next(n)) for t, v in f] for f in files]
    write_parts(src, "sensor_readings", parts, schemas.SENSOR_READINGS)
    run(jobs.window_min_with_late_output(stream(spark, src, "sensor_readings"), out, ckpt))
    closed, late = jobs.late_output_views(spark, out, schemas.SENSOR_READINGS)
    # after file 2 the watermark is 23 s: file 3's row at 2 s falls in the closed window ending at 15 s
    assert sorted((r["timestamp"] - ms(0), r["temperature"]) for r in late.collect()) == [(2000, 5.0), (3000, 1.0)]
    assert sorted((r["window_end"] - ms(0), r["min_value"]) for r in closed.collect()) == [(15000, 10.0), (30000, 2.0)]


def test_idle_count_stream_reports_on_timers(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    parts = [[("m", 5.0, ms(0), received(0), 1), ("m", 9.0, ms(10), received(10), 2)],
             [("m", 1.0, ms(70), received(70), 3)],
             [("m", 7.0, ms(200), received(200), 4)],
             [("z", 1.0, ms(270), received(270), 5)]]
    write_parts(src, "counter_readings", parts, schemas.COUNTER_READINGS)
    run(jobs.idle_count_stream(stream(spark, src, "counter_readings"), out, ckpt))
    got = sorted((r["name"], r["count"], r["report_time"] - ms(0)) for r in spark.read.parquet(out).collect())
    assert ("m", 7.0, 130000) in got and ("m", 8.0, 260000) in got
    assert [g for g in got if g[0] == "m"] == [("m", 7.0, 130000), ("m", 8.0, 260000)]


def test_window_delta_balance_stream(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    values = [100, 110, 120, 130, 140, 110, 120, 160]
    rows = [("m", "T", "m.T", float(v), ms(15 * i), received(i), i) for i, v in enumerate(values)]
    closer = [("m", "T", "m.T", 170.0, ms(300), received(300), 99)]
    write_parts(src, "meter_readings", [rows[:4], rows[4:], closer], schemas.METER_READINGS)
    run(jobs.window_delta_balance_stream(stream(spark, src, "meter_readings"), out, ckpt))
    got = sorted((r["window_end"] - ms(0), r["delta"], r["cumulative"]) for r in spark.read.parquet(out).collect())
    assert got == [(60000, 30.0, 10030.0), (120000, 20.0, 10050.0)]


def test_ingest_stream_survives_restart(spark, scratch):
    from test_messages import PAYLOADS, VALID
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    rows = [(k, received(k), "gw-1", v) for k, v in sorted(PAYLOADS.items())]
    write_parts(src, "reading_messages", [rows[:6], rows[6:12]], schemas.READING_MESSAGES)
    run(jobs.ingest_messages_stream(stream(spark, src, "reading_messages"), out, ckpt))
    write_parts(src, "reading_messages", [rows[12:]], schemas.READING_MESSAGES)
    run(jobs.ingest_messages_stream(stream(spark, src, "reading_messages"), out, ckpt))
    good = [r["msg_id"] for r in KeyedLog(f"{out}/readings", ["msg_id"]).view(spark).collect()]
    bad = [r["msg_id"] for r in KeyedLog(f"{out}/quarantine", ["msg_id"]).view(spark).collect()]
    assert sorted(good) == sorted(VALID) and Counter(good + bad) == Counter(PAYLOADS.keys())


def test_window_stream_restart_emits_each_window_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    files = [[(1, 10.0), (16, 20.0)], [(28, 30.0)], [(2, 5.0)], [(3, 1.0), (17, 2.0)], [(50, 40.0)]]
    n = iter(range(100))
    parts = [[("a", ms(t), v, received(0), next(n)) for t, v in f] for f in files]
    write_parts(src, "sensor_readings", parts[:3], schemas.SENSOR_READINGS)
    run(jobs.windowed_to_table(stream(spark, src, "sensor_readings"), windows.window_min, out, ckpt,
                               "temperature", size="15 seconds"))
    write_parts(src, "sensor_readings", parts[3:], schemas.SENSOR_READINGS)
    run(jobs.windowed_to_table(stream(spark, src, "sensor_readings"), windows.window_min, out, ckpt,
                               "temperature", size="15 seconds"))
    got = sorted((r["window_end"] - ms(0), r["min_temperature"]) for r in spark.read.parquet(out).collect())
    assert got == [(15000, 5.0), (30000, 2.0)]


def test_idle_count_stream_timers_survive_restart(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    parts = [[("m", 5.0, ms(0), received(0), 1), ("m", 9.0, ms(10), received(10), 2)],
             [("m", 1.0, ms(70), received(70), 3)],
             [("m", 7.0, ms(200), received(200), 4)],
             [("z", 1.0, ms(270), received(270), 5)]]
    write_parts(src, "counter_readings", parts[:2], schemas.COUNTER_READINGS)
    run(jobs.idle_count_stream(stream(spark, src, "counter_readings"), out, ckpt))
    write_parts(src, "counter_readings", parts[2:], schemas.COUNTER_READINGS)
    run(jobs.idle_count_stream(stream(spark, src, "counter_readings"), out, ckpt))
    got = sorted((r["name"], r["count"], r["report_time"] - ms(0)) for r in spark.read.parquet(out).collect())
    assert [g for g in got if g[0] == "m"] == [("m", 7.0, 130000), ("m", 8.0, 260000)]


def test_exact_idle_counts_do_not_depend_on_batches(spark, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    random = Random(4)
    rows, at = [], 0.0
    for i in range(120):
        at += random.choice([0.5, 2, 40, 61])
        rows.append((random.choice("ab"), float(random.randint(1, 9)), ms(at - random.choice([0, 0, 3, 5, 90])), received(i), i))
    rows[3:3] = [("a", None, ms(9000), received(3), 900), ("b", 1.0, None, received(3), 901)]
    for part, size in enumerate((1, 50, 7, 64)):  # a stop and restart after each part
        src = os.path.join(scratch, "src")
        write_parts(src, "counter_readings", [rows[:size]], schemas.COUNTER_READINGS)
        rows = rows[size:] or rows
        run(jobs.exact_idle_count_stream(stream(spark, src, "counter_readings"), out, ckpt))
    every = spark.read.schema(schemas.COUNTER_READINGS).parquet(src).collect()
    seen, on_time = None, {}
    for r in sorted((r for r in every if r.value is not None and r.timestamp is not None), key=lambda r: r.seq):
        if seen is None or r.timestamp > seen - 5000:
            on_time.setdefault(r["name"], []).append((r.timestamp, r.seq, r.value))
        seen = max(seen or 0, r.timestamp)
    want = []
    for name, found in on_time.items():
        found.sort()
        for i, (t, _, _) in enumerate(found):
            if i + 1 == len(found) or found[i + 1][0] - t > 60_000:
                want.append((name, found[0][2] + i, t + 60_000))
    assert len(want) > 10 and sorted(map(tuple, jobs.exact_idle_reports(spark, out).collect())) == sorted(want)


@pytest.mark.parametrize("most", [1, 2, 9])
def test_each_reading_is_in_a_snapshot_or_late(spark, scratch, most):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))

    def reading(seq, at, delivered, value=1.0):
        return "d", "N", "d.N", value, ms(at), received(delivered), seq

    hours = [[reading(0, 10, 10), reading(1, 3500, 3500), reading(2, 20, 3599, 0.5)],  # the first hour drops nothing
             [reading(3, 30, 3600), reading(4, 3434, 3601), reading(5, 3480, 3602), reading(6, 7000, 7000, None)],
             [reading(7, 3450, 7200), reading(8, 9000, 7201)]]
    # However the hours are cut into files.
    for part in [hour[i:i + most] for hour in hours for i in range(0, len(hour), most)]:
        write_parts(src, "meter_readings", [part], schemas.METER_READINGS)
        run(jobs.snapshots_with_late_output(stream(spark, src, "meter_readings"), out, ckpt))
    late = {r.seq: r.window_end - ms(0) for r in spark.read.parquet(f"{out}/late").collect()}
    assert late == {3: 60_000, 4: 3_480_000, 7: 3_480_000}
    found = {r.window_end - ms(0): (r.value, r.rows) for r in jobs.merged_snapshots(spark, out).collect()}
    assert found == {60_000: (0.5, 2), 3_540_000: (1.0, 2), 9_060_000: (1.0, 1)}


def test_published_totals_are_valid_messages(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    # Made-up gateway messages.
    values = [("t", 100), ("t", 110.5), ("u", -3), ("t", 5), (None, 1), ("t", "9"), ("", 2), ("u", 4)]
    rows = [(i, received(i), "gw", json.dumps({"device_id": 'd"1', "name": "é", "tag": tag, "value": v, "timestamp": 7 + i}))
            for i, (tag, v) in enumerate(values)]
    for part in (rows[:3], rows[3:]):
        write_parts(src, "reading_messages", [part], schemas.READING_MESSAGES)
        run(jobs.totalize_messages_stream(stream(spark, src, "reading_messages"), out, ckpt))
    feed = spark.read.parquet(f"{out}/feed")
    assert {r.msg_id: r.value for r in feed.collect()} == {0: 100, 1: 110.5, 2: -6, 3: 10, 6: 2, 7: 1}
    again = parse_messages(feed.select("msg_id", F.col("value").alias("total"), F.col("timestamp").alias("at"), "payload"))
    assert all(r.reason is None and r.value == r.total and r.timestamp == r.at and r.device_id == 'd"1' for r in again.collect())
    assert {r.msg_id for r in spark.read.parquet(f"{out}/quarantine").collect()} == {4, 5}


def test_idle_count_holds_stretches_instead_of_rows():
    random = Random(9)
    rows = [(random.choice([1, 1, 1, 5]) * random.randrange(-40, 400) * 1000, i, float(i)) for i in range(500)]
    chunks = [pd.DataFrame(rows[i:i + 90], columns=["timestamp", "seq", "value"]) for i in range(0, 500, 90)]
    found = IdleCountProcessor()._stretches(iter(chunks))
    want = {}
    for t, seq, value in sorted(rows):
        first, _, n = want.get(t // 60_000, ((t, seq, value), t, 0))
        want[t // 60_000] = (first, t, n + 1)
    got = [((r.timestamp, r.seq, r.value), r["last"], r["rows"]) for _, r in found.iterrows()]
    assert got == [want[k] for k in sorted(want)]


def test_a_large_micro_batch_gets_more_tasks(spark, scratch):
    rows = [("d", f"n{i}", f"d.n{i}", float(i), ms(i), received(i), i) for i in range(40)]
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        jobs.totalize_micro_batch(meters(spark, rows), 0, scratch, ("name",), "add_reading", ("received_at", "seq"), segment_rows=4)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    written = jobs.read_rows(spark, scratch)
    assert written.select(F.input_file_name()).distinct().count() > 2
    assert {r.seq: r.value for r in written.collect()} == {i: float(i) for i in range(40)}
