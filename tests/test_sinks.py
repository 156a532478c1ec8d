import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from helpers import meters, ms, received
from meterflow.functions import reading_line
from meterflow.sinks.outputs import KeyedLog, RowSink, deliver_once, deliver_rows, read_batches, write_batch_once


def test_lines_parse_back(spark):
    values = [1020.0, 1e7, 0.1 + 0.2, -3.5e-12, 123456789.123456]
    rows = [("d", "TOTAL: main", "t", v, ms(i), received(i), i) for i, v in enumerate(values)]
    got = [r["line"] for r in meters(spark, rows).select("seq", reading_line().alias("line")).orderBy("seq").collect()]
    for line, v, i in zip(got, values, range(len(values))):
        name, value, ts = line.rsplit(":", 2)
        assert name == "TOTAL: main" and float(value) == v and int(ts) == ms(i)
    assert meters(spark, [("d", "TOTAL", "t", 1020.0, 1704067200000, received(0), 0)]).select(
        reading_line().alias("l")).first()["l"] == "TOTAL:1020.0:1704067200000"


def test_keyed_log_replay_changes_nothing(spark, scratch):
    log = KeyedLog(os.path.join(scratch, "log"), ["k"])
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v long")
    b = spark.createDataFrame([("x", 5), (None, 9)], "k string, v long")
    log.append(a, 0)
    log.append(b, 1)
    log.append(b, 1)
    assert sorted(map(tuple, log.view(spark).collect()), key=str) == sorted([("x", 5), ("y", 2), (None, 9)], key=str)


# The sink class below lives in this test module; send it to the workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Collect(RowSink):
    def __init__(self, acc):
        self.acc = acc

    def open(self, partition_id, epoch_id):
        self.n = 0
        return True

    def process(self, row):
        self.n += 1

    def close(self, error):
        self.acc.add(self.n)


def test_callback_sink_hooks(spark):
    acc = spark.sparkContext.accumulator(0)
    deliver_rows(spark.range(0, 1000, numPartitions=7), Collect(acc), epoch_id=3)
    assert acc.value == 1000


class Seen(RowSink):
    """Counts the rows that print as one of those expected."""

    def __init__(self, acc, expected):
        self.acc, self.expected = acc, expected

    def process(self, row):
        self.acc.add(repr(row) in self.expected and row["k"] == row.k == row[0])


@pytest.mark.parametrize("columns", ["*", "*, timestamp'2024-01-01 00:00:00' as t, struct(k) as s"])
def test_callback_sink_gets_rows_as_collected(spark, columns, monkeypatch):
    rows = spark.sql("select * from values (1, 'it''s', null, 0.1d, true), (null, null, 5L, null, null), (3, 'é\\n', 6L, double('nan'), false)"
                     " as t(k, name, n, value, flag)").selectExpr(*columns.split(", "))
    expected = {repr(r) for r in rows.collect()}
    if columns == "*":  # large tables of plain columns must not be pickled row by row
        monkeypatch.delattr(type(rows), "foreachPartition")
    acc = spark.sparkContext.accumulator(0)
    deliver_rows(rows, Seen(acc, expected))
    assert acc.value == 3


def test_console_prints_every_row(scratch):
    # Rows are printed by the executors, so a session of its own lets the test read their output.
    code = ("from meterflow.session import build_session\n"
            "from meterflow.sinks import console\n"
            "console(build_session('local[2]').range(1000, 1050))\n")
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=env, cwd=scratch, timeout=120)
    assert run.returncode == 0, run.stderr[-2000:]
    assert all(f"Row(id={i})" in run.stdout + run.stderr for i in range(1000, 1050))


def test_interrupted_batch_is_written_once(spark, scratch):
    path = os.path.join(scratch, "rows")
    # What a writer leaves when it dies before it marks its files as finished.
    spark.range(5).write.parquet(f"{path}/batch_id=0/attempt=dead")
    os.remove(f"{path}/batch_id=0/attempt=dead/_SUCCESS")
    for _ in range(3):
        write_batch_once(spark.range(5), path, 0)
    write_batch_once(spark.range(5, 7), path, 1)
    assert sorted(r["id"] for r in read_batches(spark, path).collect()) == list(range(7))
    acc = spark.sparkContext.accumulator(0)
    for _ in range(2):
        deliver_once(spark.range(9), Collect(acc), os.path.join(scratch, "done"), 4)
    assert acc.value == 9


def test_compacted_log_reads_the_same(spark, scratch):
    log = KeyedLog(os.path.join(scratch, "log"), ["k"])
    log.append(spark.createDataFrame([("x", 1), ("y", 2)], "k string, v long"), 0)
    log.append(spark.createDataFrame([("x", 5)], "k string, v long"), 1)
    log.compact(spark)
    log.append(spark.createDataFrame([("y", 7), ("z", 3)], "k string, v long"), 2)
    log.append(spark.createDataFrame([("y", 7), ("z", 3)], "k string, v long"), 2)
    assert sorted(map(tuple, log.view(spark).collect())) == [("x", 5), ("y", 7), ("z", 3)]
    log.compact(spark)
    assert sorted(map(tuple, log.view(spark).collect())) == [("x", 5), ("y", 7), ("z", 3)]
