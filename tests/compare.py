"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("league_matches", "league_lines", "cup_days", "score_batches")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return _norm(a) == _norm(b)


def assert_same(spark_df, sql: str, folder: str, key: list[str], tol: float = 1e-9,
                columns: list[str] | None = None) -> int:
    """Assert equal row sets keyed by ``key``; returns the row count."""
    cols, rows = duck(sql, folder)
    columns = columns or cols
    sp = spark_df.select(*columns).collect()
    dk = {tuple(_norm(r[cols.index(k)]) for k in key): r for r in rows}
    sk = {tuple(_norm(r[k]) for k in key): r for r in sp}
    assert len(dk) == len(rows), "oracle key not unique"
    assert len(sk) == len(sp), "spark key not unique"
    missing = set(dk) - set(sk)
    extra = set(sk) - set(dk)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, srow in sk.items():
        drow = dk[k]
        for c in columns:
            if not _close(srow[c], drow[cols.index(c)], tol):
                bad.append((k, c, srow[c], drow[cols.index(c)]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:8]}"
    return len(sp)
