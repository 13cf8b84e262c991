"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("portal_lines", "breach_batches", "breach_store", "kev_entries", "kev_store",
          "nvd_responses", "cve_store")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, tables_dir: str, sql: str) -> list[str]:
    """Differences between the Spark result and the statement (empty when equal)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if list(cols) != list(got_cols):
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected)
    if got != exp:
        gs, es = set(got), set(exp)
        problems.append(f"rows differ: {len(got)} vs {len(exp)}; only spark {sorted(gs - es, key=str)[:5]}; "
                        f"only sql {sorted(es - gs, key=str)[:5]}")
    return problems
