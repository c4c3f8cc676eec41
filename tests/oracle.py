"""Compare Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, columns, digits=6):
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=repr)


def _missing(v) -> bool:
    if v is None:
        return True
    if isinstance(v, (str, list, tuple, dict)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same(spark_df, expected: pd.DataFrame, key, rel=1e-6):
    """Rows must match on ``key``; numbers agree to a relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = got.sort_values(list(key)).reset_index(drop=True)
    e = expected.sort_values(list(key)).reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c], e[c])):
            a_missing = _missing(a)
            b_missing = _missing(b)
            if a_missing or b_missing:
                assert a_missing and b_missing, (c, i, a, b, g.loc[i, list(key)].tolist())
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (c, i, a, b, g.loc[i, list(key)].tolist())
            else:
                assert a == b, (c, i, a, b, g.loc[i, list(key)].tolist())
