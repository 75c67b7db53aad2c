"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("employees", "access_logs", "resource_types", "access_policy")


def duckdb_result(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    """Differences between the Spark rows and the SQL rows, as a list of messages."""
    cols, expected = duckdb_result(data_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(exp)}")
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        if not _rows_close(g, e, rel_tol):
            problems.append(f"row differs: spark {g} vs sql {e}")
            if len(problems) > 5:
                break
    return problems


def _rows_close(a, b, rel_tol):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
