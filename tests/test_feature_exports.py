"""The flat feature table against the same figures taken with pandas."""

import re

import numpy as np
import pandas as pd

from sessionlens import config
from sessionlens.operators import matrix as mx
from sessionlens.plans import feature_exports as X

KEYS = ["session_id", "level_group"]
SUMMARY = [name for name, _ in mx.numeric_feature_order()]


def test_column_names_are_plain_and_distinct():
    names = [X.column_name(n) for n in ("a_mean", "A_mean", "a.mean", "a mean", "1st", "é")]
    assert names[0] == "a_mean" and len(set(names)) == len(names)
    assert all(re.fullmatch(r"[a-z_][a-z0-9_]*", n) for n in names)


def test_wide_features_leave_out_replays(spark, sf001):
    wide = X.stage_feature_wide(spark, sf001)
    assert wide.columns[:26] == KEYS + SUMMARY and len(set(wide.columns)) == len(wide.columns) > 100
    got = wide.select(*KEYS, *SUMMARY).toPandas().set_index(KEYS).sort_index().astype(float)

    rows = pd.read_parquet(f"{sf001}/game_events.parquet")
    rows = rows.sort_values(KEYS + ["index", "elapsed_time"], kind="stable")
    rows["elapsed_time_diff"] = rows.groupby(KEYS).elapsed_time.diff().fillna(0).clip(0, 1_000_000_000)
    closing = rows[rows.fqid == rows.level_group.map(config.CLOSING_CHECKPOINTS)]
    cut = closing.groupby(KEYS).elapsed_time.first().rename("cut").reset_index()
    rows = rows.merge(cut, on=KEYS, how="left")
    rows = rows[rows.cut.isna() | (rows.elapsed_time <= rows.cut)].astype({"page": float})
    want = rows.groupby(KEYS)[list(config.NUMERIC_COLUMNS)].agg(["mean", "min", "max"]).astype(float)
    want.columns = [f"{c}_{s}" for c, s in want.columns]
    for stage, part in want.groupby(level="level_group"):
        dropped = [c for c in want if part[c].isna().mean() > 0.9 or part[c].nunique(dropna=False) == 1]
        want.loc[part.index, dropped] = np.nan
    assert got.index.equals(want.sort_index().index)
    np.testing.assert_allclose(got.to_numpy(), want.sort_index()[SUMMARY].to_numpy(), rtol=1e-9)


def test_a_stage_without_any_value_keeps_its_row(spark):
    rows = [(s, "0-4", name, value) for s, value in ((1, 1.0), (2, 2.0), (3, None)) for name in ("a", "b")]
    wide = X.widen(spark.createDataFrame(rows, "session_id long, level_group string, feature string, value double"), ["a"])
    assert sorted(map(tuple, wide.collect())) == [(1, "0-4", 1.0, 1.0), (2, "0-4", 2.0, 2.0), (3, "0-4", None, None)]
