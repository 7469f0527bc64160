"""Helpers to compare a Spark result with a DuckDB reference query or a brute-force frame."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

from pitchside.sources.schemas import TABLES


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            non_null = s.dropna()
            if len(non_null) and hasattr(non_null.iloc[0], "isoformat") and not isinstance(non_null.iloc[0], str):
                conv = pd.to_datetime(s)
                if isinstance(conv.dtype, pd.DatetimeTZDtype):
                    conv = conv.dt.tz_convert("UTC").dt.tz_localize(None)
                if pd.api.types.is_datetime64_any_dtype(conv):
                    out[c] = conv.astype("datetime64[us]")
                else:
                    out[c] = conv
    return out


def _key(v):
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return (0, "")
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, (float, np.floating)):
        return (1, f"{round(float(v), 6):.6f}")
    return (1, str(v))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rtol=1e-6, atol=1e-6):
    columns = list(columns or expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    a = _normalise(actual[columns])
    e = _normalise(expected[columns])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a = a.iloc[sorted(range(len(a)), key=lambda i: tuple(_key(v) for v in a.iloc[i]))].reset_index(drop=True)
    e = e.iloc[sorted(range(len(e)), key=lambda i: tuple(_key(v) for v in e.iloc[i]))].reset_index(drop=True)
    for c in columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_numeric_dtype(av) and pd.api.types.is_numeric_dtype(ev) and not pd.api.types.is_bool_dtype(av):
            an = av.astype("float64").to_numpy()
            en = ev.astype("float64").to_numpy()
            both_nan = np.isnan(an) & np.isnan(en)
            close = np.isclose(an, en, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: first mismatch at {bad[:5]}: {an[bad[:5]]} vs {en[bad[:5]]}"
        else:
            for i in range(len(av)):
                x, y = av.iloc[i], ev.iloc[i]
                xn = x is None or (not isinstance(x, (list, np.ndarray, dict)) and pd.isna(x))
                yn = y is None or (not isinstance(y, (list, np.ndarray, dict)) and pd.isna(y))
                if xn and yn:
                    continue
                assert (not xn and not yn) and _key(x) == _key(y), f"column {c} row {i}: {x!r} != {y!r}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def check_against_sql(spark_df, tables_dir: str, sql: str, **kw):
    actual = spark_frame(spark_df)
    expected = duck(tables_dir, sql)
    assert_frames_match(actual, expected, columns=list(actual.columns), **kw)
    return actual
