"""Compare a Spark query with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

LEDGER_TABLES = ("fact_date_customer_campaign", "dim_customer", "fact_landing", "report_runs")


def duckdb_result(sql: str, folder: str, tables=LEDGER_TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if v is None:
        return ("0", None)
    return ("s", v)


def _key(row):
    return tuple((t, "" if v is None else str(v)) for t, v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sql: str, folder: str, ordered_by=None):
    cols, expected = duckdb_result(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalized(got), normalized(expected)
    for x, y in zip(a, b):
        assert x == y, (x, y)
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got]
        assert keys == sorted(keys, key=lambda k: tuple("" if v is None else v for v in k))
