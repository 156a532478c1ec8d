"""Compare a Spark DataFrame with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("meter_readings", "counter_readings", "sensor_readings", "text_lines", "reading_messages")
SQL_DIR = Path(__file__).resolve().parent.parent / "meterflow" / "plans" / "sql"


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, float):
        if math.isnan(v):
            return ("2", "nan")
        return ("1", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("1", v.isoformat())
    if isinstance(v, dt.date):
        return ("1", v.isoformat())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("1", float(v))
    return ("1", v)


def _sort_key(row):
    out = []
    for v in row:
        tag, x = _norm(v)
        if isinstance(x, float):
            x = round(x, 6)
        out.append((tag, str(type(x)), x))
    return out


def rows_equal(a, b, rel=1e-9, abs_tol=1e-6) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(sa, sb)):
        for x, y in zip(ra, rb):
            tx, nx = _norm(x)
            ty, ny = _norm(y)
            if tx != ty:
                return False, f"row {i}: {ra} vs {rb}"
            if isinstance(nx, float) and isinstance(ny, float):
                if not math.isclose(nx, ny, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {ra} vs {rb}"
            elif nx != ny:
                return False, f"row {i}: {ra} vs {rb}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in got]
