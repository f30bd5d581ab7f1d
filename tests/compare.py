"""Row-set comparison of a Spark result with a DuckDB result, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("bar_history", "bar_payloads", "news_raw", "news_pages", "article_scores", "tickers", "strategy_configs")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def frame_rows(pdf: pd.DataFrame) -> list[dict]:
    out = []
    for rec in pdf.to_dict("records"):
        out.append({k: _norm(None if (v is pd.NaT) else v) for k, v in rec.items()})
    return out


def assert_same_rows(actual: list[dict], expected: list[dict], keys: list[str], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    cols = list(expected[0].keys()) if expected else []
    if actual:
        assert sorted(actual[0].keys()) == sorted(cols), f"columns {sorted(actual[0].keys())} != {sorted(cols)}"

    def sort_key(r):
        return tuple((r[k] is None, r[k] if r[k] is not None else 0) for k in keys)

    a_sorted = sorted(actual, key=sort_key)
    e_sorted = sorted(expected, key=sort_key)
    bad = []
    for ra, re in zip(a_sorted, e_sorted):
        for c in cols:
            if not _close(ra[c], re[c], rel):
                bad.append((c, {k: ra[k] for k in keys}, ra[c], re[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
