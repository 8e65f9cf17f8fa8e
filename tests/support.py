"""Helpers shared by the tests: data location, DuckDB results, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tidewater" / "plans" / "sql"


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 datasets (``TEST_DATA_DIR``)."""
    return Path(os.environ["TEST_DATA_DIR"])


def dataset(name: str) -> str:
    return str(data_root() / name)


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def normal(value):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted((str(k), normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Multiset equality of normalised rows, with a short difference report."""
    a = Counter(tuple(normal(v) for v in row) for row in left)
    b = Counter(tuple(normal(v) for v in row) for row in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only left {only_a}; only right {only_b}"
