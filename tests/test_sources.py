import os

from helpers import meters, ms, received
from meterflow import schemas
from meterflow.operators.cleaning import select_measure
from meterflow.sinks.outputs import KeyedLog, write_lines
from meterflow.sources import read_line_stream, read_lines, read_readings, read_table
from meterflow.streaming import jobs

ROWS = [("d1", "TOTAL", "d1.TOTAL", 1020.5, ms(0), received(0), 1),
        ("d1", "TOTAL", None, None, None, received(1), 2),
        ("d 2", "FLOW, RATE", "d 2.FLOW, RATE", float("nan"), ms(2), received(2), 3)]
from meterflow.sources import read_table


def test_json_and_csv_read_back_with_the_declared_schema(spark, scratch):
    df = meters(spark, ROWS)
    for fmt in ("json", "csv", "parquet"):
        path = os.path.join(scratch, fmt)
        w = df.write.mode("overwrite")
        (w.option("header", "true") if fmt == "csv" else w).format(fmt).save(path)
        back = read_readings(spark, path, schemas.METER_READINGS, fmt=fmt)
        assert back.schema == schemas.METER_READINGS
        got = sorted(back.collect(), key=lambda r: r["seq"])
        assert [r["seq"] for r in got] == [1, 2, 3]
        assert got[0]["value"] == 1020.5 and got[1]["tag"] is None and got[2]["name"] == "FLOW, RATE"


def test_select_measure_keeps_keys_time_and_value(spark):
    out = select_measure(meters(spark, ROWS), keys=("tag",), value="value")
    assert out.columns == ["tag", "timestamp", "value"]


def test_text_lines_batch_and_stream(spark, scratch):
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("To be, or not\n\n,to BE\n")
    lines = read_lines(spark, src)
    assert sorted(r["value"] for r in lines.collect()) == ["", ",to BE", "To be, or not"]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = jobs.word_count_stream(read_line_stream(spark, src), out, ckpt)
    q.awaitTermination()
    got = {r["word"]: r["count"] for r in KeyedLog(out, ["word"]).view(spark, ["word", "count"]).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_write_lines_rolls_files(spark, scratch):
    path = os.path.join(scratch, "text")
    df = spark.range(10).selectExpr("cast(id as string) as line").coalesce(1)
    write_lines(df, path, max_records_per_file=3)
    files = [n for n in os.listdir(path) if n.endswith(".txt")]
    assert len(files) == 4
    assert sorted(int(r["value"]) for r in spark.read.text(path).collect()) == list(range(10))


def test_streams_read_tables_stored_as_folders(spark, scratch):
    rows = [(i, f"line {i}") for i in range(20)]
    spark.createDataFrame(rows, "line_id long, value string").repartition(3).write.parquet(f"{scratch}/text_lines.parquet")
    query = (read_table(spark, scratch, "text_lines", stream=True).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == rows
