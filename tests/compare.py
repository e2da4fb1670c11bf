"""Row comparison helpers: Spark results against DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

TABLES = ("shopper_records", "shopper_csv_lines", "frequency_labels")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in (_norm(x) for x in row))


def values_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_rows_equal(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False, context: str = ""
) -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{context}: row {i} width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert values_equal(x, y), f"{context}: row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
