"""Helpers to run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("subscriber_extract", "subscriber_changes", "tenure_bands")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables of ``data_dir`` registered as views; columns and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, Decimal):
        return ("num", round(float(value), 9)) if value != value.to_integral_value() else ("num", float(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    return ("v", value)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((0,) if v is None or v == ("v", None) else (1, v) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool | None = None,
                     exact_types: bool = True) -> None:
    """Spark rows equal the reference rows (in order when the SQL orders its result)."""
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered is None:
        tail = sql.strip().splitlines()[-1].upper()
        ordered = tail.lstrip().startswith("ORDER BY")
    g, e = normalise(got), normalise(expected)
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(map(_same, a, b)), f"row {i}: {a} != {b}"


def _same(a, b) -> bool:
    """Equal values; floats summed in another order may differ in their last digits."""
    if a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-11, abs_tol=1e-9)
    return a == b
