"""Quiz labels: parsing keys, reshaping, pairing with stages and deriving outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import config

KEY_PATTERN = r"^([0-9]+)_q([0-9]+)\z"


def parse_label_keys(labels: DataFrame, key_col: str = "session_id", value_col: str = "correct") -> DataFrame:
    """Split ``<session>_q<target>`` keys into a 64-bit session id and an integer target.

    A key of any other form gives null id and target, never an error.
    """
    key = F.col(key_col)
    sid = F.regexp_extract(key, KEY_PATTERN, 1)
    tgt = F.regexp_extract(key, KEY_PATTERN, 2)
    return labels.select(
        F.when(sid != "", sid.try_cast("bigint")).alias("session_id"),
        F.when(tgt != "", tgt.try_cast("int")).alias("target"),
        F.col(value_col).cast("int").alias("label"))


def pivot_labels(long_labels: DataFrame, targets=config.TARGETS, prefix: str = "correct_") -> DataFrame:
    """One row per session, one column per target, placed by target number."""
    valid = long_labels.filter(F.col("session_id").isNotNull() & F.col("target").isNotNull())
    wide = valid.groupBy("session_id").pivot("target", list(targets)).agg(F.max("label"))
    return wide.select("session_id", *[F.col(str(t)).cast("int").alias(f"{prefix}{t}") for t in targets])


def unpivot_labels(wide: DataFrame, targets=config.TARGETS, prefix: str = "correct_") -> DataFrame:
    """Wide labels back to long (session_id, target, label), nulls kept."""
    stack = ", ".join(f"{t}, `{prefix}{t}`" for t in targets)
    return wide.selectExpr("session_id", f"stack({len(targets)}, {stack}) as (target, label)")


def stage_targets(stage_col: str = "level_group",
                  stage_targets_map: Mapping[str, tuple[int, int]] = config.STAGE_TARGETS):
    """Array of the targets a stage serves."""
    expr = None
    for stage, (lo, hi) in stage_targets_map.items():
        arr = F.sequence(F.lit(lo), F.lit(hi))
        cond = F.col(stage_col) == stage
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def attach_stage_labels(events: DataFrame, long_labels: DataFrame) -> DataFrame:
    """Every (session, stage) present in the events paired with the labels of its targets."""
    stages = events.select("session_id", "level_group").distinct()
    grid = stages.select("session_id", "level_group", F.explode(stage_targets()).alias("target"))
    lab = long_labels.filter(F.col("session_id").isNotNull()).select("session_id", "target", "label")
    return grid.join(lab, ["session_id", "target"], "left").select(
        "session_id", "level_group", "target", F.col("label").cast("int").alias("label"))


def derive_outcomes(decoded: DataFrame, rules: DataFrame, targets=config.TARGETS) -> DataFrame:
    """Per session and target: null without a pass marker, 0 with pass and fail, 1 with pass only.

    Lines are matched to the fixed rule table with a broadcast join; one
    aggregation per session and target (with map-side partial aggregation)
    collapses any number of lines. Sessions with decoded lines but no marker
    still get all targets, with null.
    """
    r = F.broadcast(rules.select("target", "marker", "is_ok"))
    hits = decoded.select("session_id", "cur_cmd_fqid").join(r, F.col("cur_cmd_fqid") == r["marker"])
    per = hits.groupBy("session_id", "target").agg(
        F.bool_or(F.col("is_ok")).alias("passed"), F.bool_or(~F.col("is_ok")).alias("failed"))
    sessions = decoded.select("session_id").distinct()
    grid = sessions.select("session_id", F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"))
    out = grid.join(per, ["session_id", "target"], "left")
    correct = F.when(F.coalesce(F.col("passed"), F.lit(False)),
                     F.when(F.coalesce(F.col("failed"), F.lit(False)), F.lit(0.0)).otherwise(F.lit(1.0)))
    return out.select(
        F.concat(F.col("session_id").cast("string"), F.lit("_q"), F.col("target").cast("string")).alias("session_key"),
        "session_id", F.col("target").cast("int").alias("target"), correct.cast("double").alias("correct"))


def outcome_long_labels(outcomes: DataFrame) -> DataFrame:
    """Derived outcomes in the (session_id, target, label) shape of parsed labels."""
    return outcomes.select("session_id", "target", F.col("correct").cast("int").alias("label"))
