"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["listings", "calendar", "reviews", "neighbourhoods"]


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.dt.strftime("%Y-%m-%d")
        elif s.dtype == object:
            vals = [v for v in s if v is not None and not (isinstance(v, float) and np.isnan(v))]
            if vals and all(isinstance(v, (bool, np.bool_)) for v in vals):
                out[c] = s.map(lambda v: np.nan if v is None or (isinstance(v, float) and np.isnan(v))
                               else float(v))
            else:
                out[c] = s.map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
        if pd.api.types.is_bool_dtype(out[c]) or pd.api.types.is_integer_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def assert_same(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    got = _normal(spark_df.toPandas())
    exp = _normal(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="last", key=lambda s: s.astype(str)).reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="last", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in keys:
        a, b = got[c], exp[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), c
            m = ~np.isnan(a)
            assert np.allclose(a[m], b[m], rtol=rtol, atol=atol), (c, a[m][:5], b[m][:5])
        else:
            assert a.where(a.notna(), None).tolist() == b.where(b.notna(), None).tolist(), c
