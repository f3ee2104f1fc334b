"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("game_events", "answer_labels", "raw_logs", "stage_vocab", "milestone_pairs",
          "outcome_rules", "click_boxes", "text_repairs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return v
        return float(f"{v:.9g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return rows_of(pdf, cols), cols


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return False, f"missing columns {missing}; got {list(got.columns)}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            for j, (u, v) in enumerate(zip(x, y)):
                if u != v and not (isinstance(u, float) and isinstance(v, float)
                                   and math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-9)):
                    return False, f"row {i} differs at {cols[j]}: spark={x} duckdb={y}"
    return True, f"{len(a)} rows match"
