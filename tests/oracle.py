"""Compare a Spark result with SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from tillbook.sources.schemas import SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _exact(v):
    """The part of a value compared exactly: everything but floating-point numbers."""
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    return v


def _floats(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple, rel: float) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) or math.isnan(y):
            if not (math.isnan(x) and math.isnan(y)):
                return False
        elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
            return False
    return True


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats may differ by ``rel``."""
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    buckets: dict = {}
    for row in expected:
        buckets.setdefault(tuple(_exact(v) for v in row), []).append(_floats(row))
    for row in got:
        key = tuple(_exact(v) for v in row)
        candidates = buckets.get(key)
        assert candidates, f"unexpected row {row}"
        floats = _floats(row)
        for i, other in enumerate(candidates):
            if _close(floats, other, rel):
                candidates.pop(i)
                break
        else:
            raise AssertionError(f"no row close to {row}; nearest expected {candidates[:3]}")
