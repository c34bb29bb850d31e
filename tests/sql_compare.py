"""Comparing a Spark job with its reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        target = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and not isinstance(s.dropna().iloc[0], str):
            first = s.dropna().iloc[0]
            if hasattr(first, "isoformat"):
                out[c] = pd.to_datetime(s)
    return out


def _null(x) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _is_seq(x) -> bool:
    return isinstance(x, (list, tuple, np.ndarray))


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if _is_seq(a) or _is_seq(b):
        if not (_is_seq(a) and _is_seq(b)) or len(a) != len(b):
            return False
        return all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    a_null, b_null = _null(a), _null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, np.integer, bool, np.bool_)) and isinstance(b, (int, np.integer, bool, np.bool_)):
        return int(a) == int(b)
    return pd.Timestamp(a) == pd.Timestamp(b) if hasattr(a, "year") and hasattr(b, "year") else a == b


# Spark type names and the DuckDB types that state the same values.
_TYPES = {"string": {"VARCHAR"}, "int": {"INTEGER"}, "bigint": {"BIGINT"}, "double": {"DOUBLE"},
          "date": {"DATE"}, "timestamp": {"TIMESTAMP WITH TIME ZONE", "TIMESTAMP"}, "boolean": {"BOOLEAN"},
          "array<int>": {"INTEGER[]"}, "array<array<double>>": {"DOUBLE[][]"}, "float": {"FLOAT"},
          "array<float>": {"FLOAT[]"}, "array<array<float>>": {"FLOAT[][]"}}


def assert_same_types(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    for field, (name, dtype) in zip(spark_df.schema.fields, zip(rel.columns, rel.types)):
        spark_type = field.dataType.simpleString()
        assert str(dtype) in _TYPES.get(spark_type, {spark_type.upper()}), (field.name, spark_type, name, str(dtype))


def assert_matches(spark_df, con: duckdb.DuckDBPyConnection, sql: str, key: list[str],
                   rel: float = 1e-6, abs_tol: float = 1e-9) -> int:
    """Assert that the Spark result and the SQL result hold the same rows (by ``key``) with the
    same column types."""
    assert_same_types(spark_df, con, sql)
    got = _normalise(spark_df.toPandas())
    want = _normalise(con.execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    assert not got.duplicated(subset=key).any(), "Spark result repeats a key"
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    for c in got.columns:
        bad = [i for i, (x, y) in enumerate(zip(got[c].tolist(), want[c].tolist()))
               if not _same(x, y, rel, abs_tol)]
        assert not bad, f"column {c}: {len(bad)} rows differ, first {got.loc[bad[0]].to_dict()} vs {want.loc[bad[0]].to_dict()}"
    return len(got)
