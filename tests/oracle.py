"""Compare Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["post_feed", "activity_summary", "fragments", "subscriptions", "sub_locations"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _exact_part(row: tuple) -> tuple:
    # The row with every double blanked: these parts must match exactly.
    return tuple("<double>" if isinstance(v, float) else v for v in row)


def _grouped(rows) -> dict:
    groups: dict = {}
    for r in rows:
        groups.setdefault(_exact_part(r), []).append(r)
    for k in groups:
        groups[k].sort(key=lambda r: tuple(v for v in r if isinstance(v, float)))
    return groups


def assert_same_rows(df, sql: str, data_dir: str, digits: int = 9, ordered: bool = False):
    """``df`` (Spark) holds the same rows as ``sql`` (DuckDB), as a multiset.

    Non-double values must be equal; doubles are compared to a relative 1e-9,
    because sums of doubles depend on the order they are added in.
    """
    cols, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(_norm(v, 17) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, 17) for v in r) for r in expected]
    if ordered:
        assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want)), (
            got[:5], want[:5])
        return
    g, e = _grouped(got), _grouped(want)
    only_g = [k for k in g if k not in e or len(g[k]) != len(e[k])]
    only_e = [k for k in e if k not in g or len(g[k]) != len(e[k])]
    assert not only_g and not only_e, (
        f"{len(got)} rows vs {len(want)} expected; differing in spark: {only_g[:5]}; "
        f"differing in oracle: {only_e[:5]}")
    bad = [(a, b) for k in g for a, b in zip(g[k], e[k]) if not _close(a, b)]
    assert not bad, f"values differ beyond 1e-9: {bad[:3]}"
