"""Run reference SQL in DuckDB over a folder of source tables and compare frames."""

import datetime
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_temporal(s: pd.Series) -> bool:
    if pd.api.types.is_datetime64_any_dtype(s):
        return True
    sample = s.dropna()
    return len(sample) > 0 and isinstance(sample.iloc[0], (datetime.date, datetime.datetime, pd.Timestamp))


def _norm(s: pd.Series) -> pd.Series:
    sample = s.dropna()
    if _is_temporal(s):
        return pd.to_datetime(s).astype("datetime64[ns]")
    if len(sample) and isinstance(sample.iloc[0], (list, tuple, np.ndarray)):
        return s.map(lambda v: None if v is None else repr([_scalar(x) for x in v]))
    if len(sample) and isinstance(sample.iloc[0], decimal.Decimal):
        return s.map(lambda v: None if v is None else float(v)).astype("float64")
    if pd.api.types.is_bool_dtype(s) or (len(sample) and isinstance(sample.iloc[0], (bool, np.bool_))):
        return s.astype("object").map(lambda v: None if _missing(v) else bool(v))
    if pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")
    return s.astype("object")


def _missing(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, (float, np.floating)) and np.isnan(v)


def _scalar(x):
    if isinstance(x, (float, np.floating, decimal.Decimal)):
        return round(float(x), 6)
    if isinstance(x, np.integer):
        return int(x)
    return x


def assert_same(spark_df, expected: pd.DataFrame, ignore=("update_timestamp",), tol=1e-6, key=None):
    got = spark_df.toPandas()
    cols = [c for c in expected.columns if c not in ignore]
    assert [c for c in got.columns if c not in ignore] == cols, (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a = pd.DataFrame({c: _norm(got[c]) for c in cols})
    b = pd.DataFrame({c: _norm(expected[c]) for c in cols})
    order = list(key) if key else cols
    # Sort on a rounded copy so float noise cannot reorder rows.
    def sort_frame(df):
        keyed = df.copy()
        for c in order:
            if keyed[c].dtype == "float64":
                keyed[c] = keyed[c].round(4)
            elif keyed[c].dtype == "object":
                keyed[c] = keyed[c].map(lambda v: "\x00" if v is None else str(v))
        idx = keyed.sort_values(order, na_position="first", kind="mergesort").index
        return df.loc[idx].reset_index(drop=True)
    a, b = sort_frame(a), sort_frame(b)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype == "float64" and y.dtype == "float64":
            ok = np.isclose(x.to_numpy(), y.to_numpy(), rtol=tol, atol=tol, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(x) and pd.api.types.is_datetime64_any_dtype(y):
            ok = ((x == y) | (x.isna() & y.isna())).to_numpy()
        else:
            xs = x.astype("object").map(lambda v: None if _missing(v) else v)
            ys = y.astype("object").map(lambda v: None if _missing(v) else v)
            ok = np.array([p == q for p, q in zip(xs, ys)])
        if not ok.all():
            bad = np.where(~ok)[0][:5]
            raise AssertionError(f"column {c} differs at {list(bad)}:\n{a.iloc[bad]}\n{b.iloc[bad]}")
