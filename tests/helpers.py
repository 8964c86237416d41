"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from loanbook.plans import staging as S
from loanbook.sources.raw import read_raw

RAW_TABLES = ["raw_loans", "raw_payments", "raw_customers", "loan_updates", "payment_updates", "loan_csv_lines"]


def duck(raw_dir: str, spark=None, tables=RAW_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``raw_dir`` as views and, with a session, its staged loans and customers."""
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if spark is not None:
        loans, updates, customers = (read_raw(spark, raw_dir, name) for name in ("raw_loans", "loan_updates", "raw_customers"))
        staged = {"stg_loans": S.stg_loans(loans), "stg_loan_updates": S.stg_loans(updates), "stg_customers": S.stg_customers(customers),
                  "stg_loans_with_updates": S.stg_loans(loans.unionByName(updates))}
        for name, table in staged.items():
            con.register(name, table.toArrow())
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, float) else round(x, 6))
                 if x is not None else (True, "", 0) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None, rel=1e-9):
    """Compare two row sets as multisets, with a tolerance for doubles."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y, rel=rel), f"row {i} column {name}: spark {x!r} vs sql {y!r}\n{a}\n{b}"


def compare_with_sql(df, sql: str, raw_dir: str, rel=1e-9, built=None):
    """Run ``sql`` in DuckDB over the raw tables, and the ``built`` ones by name, and compare with the DataFrame."""
    con = duck(raw_dir, df.sparkSession)
    for name, table in (built or {}).items():
        con.register(name, table.toArrow())
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, columns=df.columns, rel=rel)
    return got
