"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from panelcast.sources import RAW_TABLES


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _hashable(v):
    if isinstance(v, dict):
        return tuple(sorted((k, None if x is None or x != x else round(x, 9)) for k, x in v.items()))
    if isinstance(v, (list, np.ndarray)):
        return tuple(None if x is None else round(float(x), 9) for x in v)
    return v


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(_hashable)
    return out


def _text(s: pd.Series) -> np.ndarray:
    return s.astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"}).to_numpy()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    expected = expected[cols]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _norm(actual).sort_values(cols, na_position="first").reset_index(drop=True)
    b = _norm(expected).sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = _text(x) == _text(y)
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ, first at {np.where(~ok)[0][0]}"
