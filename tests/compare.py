"""Helpers to compare a Spark DataFrame with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("cycler_samples", "raw_log_lines", "oem_sources")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, digits: int) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2 * 10.0 ** (1 - digits))
    return a == b


def difference(got: Counter, want: Counter, digits: int = 9) -> tuple[list, list]:
    """Rows only in ``want`` and rows only in ``got``.

    Rows that differ by a rounding step count as equal: a value halfway
    between two roundings may go either way.
    """
    missing, extra = list((want - got).elements()), list((got - want).elements())
    for row in list(missing):
        twin = next((k for k, other in enumerate(extra) if _close(row, other, digits)), None)
        if twin is not None:
            missing.remove(row)
            extra.pop(twin)
    return missing, extra


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 9) -> None:
    """The DataFrame and the SQL give the same multiset of rows (floats to ``digits``)."""
    cols, expected = duck_rows(sql, tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    missing, extra = difference(normalise([tuple(r) for r in df.collect()], digits), normalise(expected, digits), digits)
    assert not missing and not extra, (
        f"{len(missing)} rows missing, e.g. {missing[:3]}; {len(extra)} extra, e.g. {extra[:3]}"
    )
