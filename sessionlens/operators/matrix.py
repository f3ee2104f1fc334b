"""The long session feature matrix, feature profiles and feature selection.

All families are brought into one long table ``(session_id, level_group,
feature, value)``. Profiling and pruning run on that long table with one
aggregation per (stage, feature); only the final model input is widened,
into a vector, so no plan ever carries thousands of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.operators import events as ev
from sessionlens.operators import features as fe

KEYS = ("session_id", "level_group")


def _long(df: DataFrame, name: F.Column, value: str) -> DataFrame:
    return df.select(*KEYS, name.alias("feature"), F.col(value).cast("double").alias("value"))


def _stack_stats(df: DataFrame, prefix: F.Column, stats: Sequence[str]) -> DataFrame:
    """One long row per statistic, from a single pass over ``df``."""
    items = F.array(*[F.struct(F.concat(prefix, F.lit(f"_{s}")).alias("feature"),
                               F.col(s).cast("double").alias("value")) for s in stats])
    return df.select(*KEYS, F.explode(items).alias("_f")).select(*KEYS, "_f.feature", "_f.value")


def _stack_named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One long row per column, named after the column, from a single pass."""
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*KEYS, F.explode(items).alias("_f")).select(*KEYS, "_f.feature", "_f.value")


def _safe_name(c: F.Column) -> F.Column:
    """Feature names without dots (Spark reads dots as field access)."""
    return F.translate(c, ".", "_")


def numeric_summary_long(prepared: DataFrame) -> DataFrame:
    s = fe.stage_numeric_summary(prepared)
    return _stack_stats(s, F.col("column_name"), ["mean", "min", "max"])


def session_feature_matrix(prepared: DataFrame, vocab: DataFrame | None = None, pairs: DataFrame | None = None,
                           boxes: DataFrame | None = None, events: DataFrame | None = None,
                           families: Sequence[str] | None = None) -> DataFrame:
    """Every enabled family as long rows ``(session_id, level_group, feature, value)``.

    ``prepared`` is :func:`sessionlens.operators.events.prepare_events` of the
    event log; ``events`` (the unprepared log) is needed by the milestone and
    screen families. Each family is aggregated once and turned long in a
    single pass.
    """
    enabled = set(families or FAMILIES)
    parts: list[DataFrame] = []
    if "activity" in enabled:
        a = fe.stage_activity_summary(prepared)
        parts.append(_stack_named(a, ("n_events", "n_fqids", "dwell_total", "dwell_max", "n_idle", "hover_mean")))
    if "distinct" in enabled:
        parts.append(_long(fe.stage_distinct_counts(prepared), F.concat(F.lit("nunique_"), F.col("column_name")),
                           "n_distinct"))
    if "numeric" in enabled:
        parts.append(numeric_summary_long(prepared))
    if "spread" in enabled:
        parts.append(_stack_stats(fe.stage_medians_and_spread(prepared), F.col("column_name"), ["median", "std"]))
    if "category" in enabled:
        c = fe.category_dwell_stats(prepared)
        parts.append(_stack_stats(c, F.concat_ws("_", F.lit("dwell"), "column_name", "value"),
                                  ["n", "mean", "max", "min", "median", "std"]))
    if "shares" in enabled:
        c = fe.category_shares(prepared)
        parts.append(_stack_stats(c, F.concat_ws("_", F.lit("share"), "column_name", "value"),
                                  ["dwell_sum", "count_share", "time_share"]))
    if "quantiles" in enabled:
        q = fe.nearest_rank_quantiles(prepared)
        name = F.concat(F.lit("dwell_q"), F.round(F.col("p") * 100).cast("int").cast("string"), F.lit("_"),
                        F.col("event_name"))
        parts.append(_long(q, name, "value"))
    if "level" in enabled:
        lv = fe.level_dwell_stats(prepared)
        parts.append(_stack_stats(lv, F.concat(F.lit("level"), F.col("level").cast("string")),
                                  ["n", "dwell_sum", "dwell_max", "dwell_min", "dwell_mean"]))
    if "movement" in enabled:
        m = fe.movement_stats(prepared)
        parts.append(_stack_stats(m, F.concat_ws("_", F.lit("move"), "axis", "event_name"),
                                  ["n", "sum", "mean", "std", "max", "min"]))
    if "reversals" in enabled:
        parts.append(_long(fe.clock_reversal_counts(prepared), F.lit("n_reversals"), "n_reversals"))
    if "idle" in enabled:
        i = fe.idle_gap_counts(prepared)
        parts.append(_long(i, F.concat(F.lit("idle_over_"), F.col("threshold_ms").cast("string")), "n_over"))
    if "keywords" in enabled:
        k = fe.keyword_group_dwell(prepared)
        parts.append(_stack_stats(k, F.concat(F.lit("kw_"), F.col("group_name")),
                                  ["n", "sum", "mean", "max", "min", "std"]))
    if "boxes" in enabled and boxes is not None:
        for kind in ("object", "person"):
            b = fe.click_misses(prepared, boxes, kind)
            parts.append(_long(b, _safe_name(F.concat(F.lit(f"miss_{kind}_"), F.col("box_key"))), "n_misses"))
    if "vocabulary" in enabled and vocab is not None:
        v = fe.vocabulary_dwell_stats(prepared, vocab)
        parts.append(_stack_stats(v, F.concat_ws("_", F.lit("vocab"), "column_name", F.col("position").cast("string")),
                                  ["n", "sum", "mean", "min", "max_level"]))
    if "milestones" in enabled and pairs is not None and events is not None:
        g = fe.milestone_gaps(events, pairs)
        parts.append(_stack_stats(g, F.concat(F.lit("beat"), F.col("position").cast("string")),
                                  ["duration", "index_gap"]))
        t = fe.milestone_gap_totals(events, pairs)
        parts.append(_stack_stats(t, F.lit("beat"), ["duration_total", "index_gap_total"]))
    if "screen" in enabled and events is not None:
        parts.append(_long(fe.screen_extent_ratio(events), F.lit("screen_ratio"), "ratio"))
    if "start" in enabled and events is not None:
        parts_df = ev.session_start_parts(events)
        stages = events.select(*KEYS).distinct().join(parts_df, "session_id")
        renamed = stages.select(*KEYS, *[F.col(c).alias(f"start_{c}") for c in ("year", "month", "day", "hour")])
        parts.append(_stack_named(renamed, ("start_year", "start_month", "start_day", "start_hour")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FAMILIES = ("activity", "distinct", "numeric", "spread", "category", "shares", "quantiles", "level", "movement",
            "reversals", "idle", "keywords", "boxes", "vocabulary", "milestones", "screen", "start")


def feature_profile(long: DataFrame, null_limit: float = config.NULL_SHARE_LIMIT) -> DataFrame:
    """Per stage and feature: null share, distinct values (null counted once) and flags.

    Each stage is profiled on its own sessions. Every (session, stage,
    feature) is expected to be present in ``long``; a null value is missing.
    """
    prof = long.groupBy("level_group", "feature").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count("value").alias("n_present"),
        F.count_distinct("value").alias("n_distinct"))
    n_values = F.col("n_distinct") + (F.col("n_sessions") > F.col("n_present")).cast("long")
    share = F.col("n_sessions") - F.col("n_present")
    return prof.select(
        "level_group", "feature",
        (share.cast("double") / F.col("n_sessions")).alias("null_share"),
        n_values.cast("long").alias("n_values"))


def null_profile(long: DataFrame, null_limit: float = config.NULL_SHARE_LIMIT) -> DataFrame:
    p = feature_profile(long)
    return p.select("level_group", "feature", "null_share", (F.col("null_share") > null_limit).alias("mostly_null"))


def constant_profile(long: DataFrame) -> DataFrame:
    p = feature_profile(long)
    return p.select("level_group", "feature", "n_values", (F.col("n_values") == 1).alias("constant"))


def select_features(long: DataFrame, order: DataFrame, null_limit: float = config.NULL_SHARE_LIMIT) -> DataFrame:
    """Kept features per stage with their zero-based position among the kept ones.

    ``order`` gives ``(feature, rank)``: the intended order of the features. A
    feature is constant if it is always null, or never and its extremes are equal.
    """
    p = long.groupBy("level_group", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("present"), F.min("value").alias("low"), F.max("value").alias("high"))
    null_share = (F.col("n") - F.col("present")).cast("double") / F.col("n")
    varies = (F.col("present") > 0) & ((F.col("present") < F.col("n")) | (F.col("low") != F.col("high")))
    kept = p.filter((null_share <= null_limit) & varies)
    ranked = kept.join(F.broadcast(order), "feature")
    w = Window.partitionBy("level_group").orderBy("rank", "feature")
    return ranked.select("level_group", "feature", (F.row_number().over(w) - 1).cast("int").alias("position"))


def feature_order(long: DataFrame) -> DataFrame:
    """A stable order for the features of a long matrix: by name (one small aggregation)."""
    names = long.select("feature").distinct()
    return names.select("feature", F.dense_rank().over(Window.orderBy("feature")).alias("rank"))


def numeric_feature_order(columns=config.NUMERIC_COLUMNS, stats=("mean", "min", "max")):
    """Rank of ``<column>_<stat>`` features: by column, then statistic."""
    return [(f"{c}_{s}", i * len(stats) + j) for i, c in enumerate(columns) for j, s in enumerate(stats)]
