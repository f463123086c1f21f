"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["inventory_log", "rfp_commitments", "event_multipliers", "fill_scenarios", "log_export_lines"]


def duckdb_result(data_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(statement).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and not hasattr(b, "date") or hasattr(b, "date") and not hasattr(a, "date"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def mismatches(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-9) -> list[str]:
    got = spark_df.toPandas()
    columns = list(got.columns)
    problems = []
    if columns != list(expected.columns):
        return [f"columns {columns} != {list(expected.columns)}"]
    a, b = rows_of(got, columns), rows_of(expected, columns)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if not same_value(x, y, rel, abs_):
                problems.append(f"{c}: {x!r} != {y!r}")
                break
        if len(problems) > 5:
            break
    return problems
