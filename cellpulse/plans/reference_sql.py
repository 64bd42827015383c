"""Reference SQL stating what the named queries return, for DuckDB.

Each ``sql/<name>.sql`` file is a query over the tables ``cycler_samples``,
``raw_log_lines`` and ``oem_sources`` (registered as views). Shared steps,
such as parsing the export text or the per-cell sample order, are the
common table expressions in ``sql/base/``; they are put in front of every
query, in dependency order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE_ORDER = [
    "parsed", "tel", "seq", "edges", "valid_edges", "cells", "targets", "features", "training",
    "folds", "baseline", "raw_split", "raw_kept", "raw_fields", "raw_tel",
]


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def base_ctes() -> str:
    """The shared common table expressions as one ``WITH`` clause."""
    parts = [f"{name} AS (\n{_strip_comments((SQL_DIR / 'base' / f'{name}.sql').read_text())}\n)"
             for name in BASE_ORDER]
    return "WITH " + ",\n".join(parts)


def with_base(body: str) -> str:
    """Wrap a query body that refers to the shared steps into a full query."""
    return f"{base_ctes()}\nSELECT * FROM (\n{body.strip()}\n) AS q"


def reference_sql(name: str) -> str:
    """The full DuckDB query for ``name``."""
    return with_base((SQL_DIR / f"{name}.sql").read_text())


def reference_queries() -> dict[str, str]:
    """All named reference queries."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
