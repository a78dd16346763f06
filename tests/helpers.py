"""Comparison helpers shared by the tests."""

import math

import duckdb
import pandas as pd

TABLES = ["log_lines", "log_groups", "http_requests", "raw_objects", "ingest_runs", "events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return "None"
    if isinstance(v, float):
        return "None" if math.isnan(v) else f"{v:.6f}"
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str(list(v))
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str).replace("NaT", "None")
        else:
            out[c] = s.map(_cell)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = canonical(got), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = (a != b).any(axis=1)
    assert not diff.any(), f"first differing rows:\n{a[diff].head(3)}\n{b[diff].head(3)}"
