"""Jobs against their DuckDB SQL, and approximate jobs against exact answers, on the shared tables."""

import math

import pytest

from compare import duck_rows, duckdb_views, rows_equal, spark_rows, sql_for
from meterflow.plans import batch, consumption, streams

BATCH = {
    "clean_meter_readings": batch.clean_meter_readings,
    "clean_sensor_readings": batch.clean_sensor_readings,
    "dedupe_meter_readings": batch.dedupe_meter_readings,
    "land_meter_readings": batch.land_meter_readings,
    "totalize_by_name": batch.totalize_by_name,
    "totalize_restart": batch.totalize_restart,
    "totalize_per_tag": batch.totalize_per_tag,
    "meter_reset_events": batch.meter_reset_events,
    "daily_meter_consumption": batch.daily_meter_consumption,
    "hourly_load_profile": batch.hourly_load_profile,
    "idle_count": batch.idle_count,
    "temperature_jump_alerts": batch.temperature_jump_alerts,
    "counter_snapshot_job": batch.counter_snapshot_job,
    "tagged_counter_snapshot": batch.tagged_counter_snapshot,
    "snapshot_idle_count": batch.snapshot_idle_count,
    "window_min": batch.window_min,
    "window_avg": batch.window_avg,
    "window_min_max": batch.window_min_max,
    "readme_delta_totalizer": batch.readme_delta_totalizer,
    "late_reading_report": batch.late_reading_report,
    "late_row_side_output": batch.late_row_side_output,
    "reading_quality_report": batch.reading_quality_report,
    "name_variants": batch.name_variants,
    "ingest_meter_messages": batch.ingest_meter_messages,
    "tokenize_lines": batch.tokenize_lines,
    "batch_word_count": batch.batch_word_count,
    "running_word_count": batch.running_word_count,
    "top_words": batch.top_words,
    "readings_with_temperature": consumption.readings_with_temperature,
    "consumption_report": consumption.consumption_report,
    "billing_corrections": consumption.billing_corrections,
    "silent_meters_per_hour": consumption.silent_meters_per_hour,
    "consumption_level_shifts": consumption.consumption_level_shifts,
    "energy_signature": consumption.energy_signature,
}

STREAMS = {
    "totalize_by_name": streams.cumulative_analytic,
    "run_named_analytic": streams.run_named_analytic,
    "checkpointed_totalize_stream": streams.checkpointed_totalize_stream,
    "meter_total_state_upsert": streams.meter_total_state_upsert,
    "counter_snapshot_job": streams.counter_snapshot_upsert,
    "socket_word_count": streams.socket_word_count,
    "ingest_meter_messages": streams.ingest_meter_messages_stream,
    "window_min": batch.sensor_window_stats,
    "idle_count_stream_exact": streams.idle_count_stream_exact,
    "late_row_side_output_stream": streams.late_row_side_output_stream,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_views(folder)


def check(spark, tables, sql_name, job):
    folder, con = tables
    df = job(spark, folder)
    ok, msg = rows_equal(spark_rows(df), duck_rows(con, sql_for(sql_name), df.columns))
    assert ok, msg


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_job_matches_sql(spark, tables, name):
    check(spark, tables, name, STREAMS[name])


def test_approximate_jobs_within_bounds(spark, tables):
    folder, con = tables
    est = batch.approx_distinct_words(spark, folder).first()["distinct_words"]
    exact = con.sql("SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(lower(value), "
                    "'[A-Za-z0-9_]+')) AS w FROM text_lines)").fetchall()[0][0]
    assert abs(est - exact) <= 0.02 * exact
    hours = {r["hour_start"]: r["tags"] for r in batch.approx_distinct_meters_per_hour(spark, folder).collect()}
    exact = dict(con.sql("SELECT make_timestamp((\"timestamp\" // 3600000) * 3600000000) AS h, count(DISTINCT tag) "
                         "FROM meter_readings WHERE \"timestamp\" IS NOT NULL AND tag IS NOT NULL GROUP BY h").fetchall())
    assert set(hours) == set(exact)
    assert all(abs(hours[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_percentiles_rank_error(spark, tables):
    folder, con = tables
    got = {(r["id"], r["window_end"]): r for r in batch.approx_sensor_percentiles(spark, folder).collect()}
    values = {}
    for i, end, t in con.sql("SELECT id, (\"timestamp\" // 3600000 + 1) * 3600000, temperature FROM sensor_readings "
                             "WHERE \"timestamp\" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)"
                             ).fetchall():
        values.setdefault((i, end), []).append(t)
    assert set(got) == set(values)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[key]["rows"] == n
        for p, q in ((got[key]["p50"], 0.5), (got[key]["p95"], 0.95)):
            lo = next(i for i, x in enumerate(xs) if x == p) + 1
            hi = n - next(i for i, x in enumerate(reversed(xs)) if x == p)
            assert min(abs(r - q * n) for r in (lo, hi, min(max(q * n, lo), hi))) <= 0.01 * n + 1


def test_quarantine_and_readings_cover_every_message(spark, tables):
    folder, con = tables
    good = {r["msg_id"] for r in batch.parsed_meter_messages(spark, folder).collect()}
    bad = batch.quarantined_messages(spark, folder).collect()
    assert not good & {r["msg_id"] for r in bad} and all(r["reason"] for r in bad)
    total = con.sql("SELECT count(*) FROM reading_messages").fetchall()[0][0]
    assert len(good) + len(bad) == total


def test_reading_lines_parse_back(spark, tables):
    folder, con = tables
    lines = {r["seq"]: r["line"] for r in batch.format_reading_lines(spark, folder).collect()}
    rows = con.sql("SELECT seq, name, value, \"timestamp\" FROM meter_readings "
                   "WHERE \"timestamp\" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)").fetchall()
    assert len(lines) == len(rows)
    for seq, name, value, ts in rows:
        n, v, t = lines[seq].rsplit(":", 2)
        assert n == name and float(v) == value and int(t) == ts and not math.isnan(float(v))
