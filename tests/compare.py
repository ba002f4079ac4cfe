"""Compare a Spark result with the same question answered by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "category", "film", "film_category", "actor", "film_actor", "inventory", "renter", "address",
    "rental", "payment", "app_reviews", "bike_rides",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, exact: bool = False):
    if v is None:
        return None
    if exact:
        return format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows, exact=()) -> list[tuple]:
    """Rows in a common order. Columns whose position is in ``exact`` hold decimals to compare in full."""
    return sorted((tuple(_norm(v, i in exact) for i, v in enumerate(r)) for r in rows), key=_key)


def assert_same(df, sql: str, root: str, allow_empty: bool = False) -> None:
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    if not allow_empty:
        assert expected, "reference result is empty, the comparison would prove nothing"
    both = [*got, *expected]
    exact = {i for i in range(len(cols)) if all(r[i] is None or isinstance(r[i], decimal.Decimal) for r in both)}
    a, b = normalized(got, exact), normalized(expected, exact)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in spark {extra}; only in duckdb {missing}")
