"""Cohorts, extra-session merging and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.operators.ordering import group_positions
from sessionlens.runtime import written

PRIMARY = "primary"
EXTRA = "extra"


def assign_folds(sessions: DataFrame, k: int = config.N_FOLDS, seed: int = config.FOLD_SEED,
                 cohort_col: str = "cohort") -> DataFrame:
    """Balanced, seeded k-fold assignment within each cohort.

    Sessions are ordered by a seeded 64-bit hash of their id (ties broken by
    the id), and the i-th session of a cohort in that order goes to fold
    i mod k, so fold sizes within a cohort differ by at most one. Positions
    come from :func:`group_positions`, which never sorts a whole cohort in
    one task. The result depends on the ids, k and seed only.
    """
    keyed = sessions.select("session_id", cohort_col).distinct().withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("session_id")))
    # 4,096 ranges of the hash split a cohort evenly, so each numbering window is small.
    pos = group_positions(keyed, [cohort_col], ["_h", "session_id"], [F.shiftright("_h", 52)], "_pos")
    return pos.select("session_id", cohort_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int").alias("fold"))


def primary_sessions(events: DataFrame) -> DataFrame:
    return events.select("session_id").distinct().withColumn("cohort", F.lit(PRIMARY))


def merge_cohorts(primary_events: DataFrame, primary_labels: DataFrame,
                  extra_events: DataFrame, extra_labels: DataFrame,
                  full_only: bool = False, n_targets: int = config.N_TARGETS):
    """Union primary and extra events and labels; extra sessions never overlap primary ones.

    ``*_labels`` are long (session_id, target, label). Extra sessions are the
    sessions with labels whose id is not in the primary events; with
    ``full_only`` only those with all ``n_targets`` labels non-null. Extra
    events are kept only for extra sessions, and primary labels only for sessions
    with primary events. Returns (events, labels), each with a ``cohort`` column.
    """
    primary_ids = written(primary_events.select("session_id").distinct(), "primary_ids")
    extra_ids = extra_labels.filter(F.col("session_id").isNotNull()).join(primary_ids, "session_id", "left_anti")
    if full_only:
        extra_ids = (extra_ids.groupBy("session_id")
                     .agg(F.count("label").alias("_n"))
                     .filter(F.col("_n") == n_targets).select("session_id"))
    else:
        extra_ids = extra_ids.select("session_id").distinct()
    extra_ids = written(extra_ids, "extra_ids")
    ev_extra = extra_events.join(extra_ids, "session_id", "left_semi")
    lab_extra = extra_labels.join(extra_ids, "session_id", "left_semi")
    events = (primary_events.withColumn("cohort", F.lit(PRIMARY))
              .unionByName(ev_extra.withColumn("cohort", F.lit(EXTRA))))
    lab_primary = primary_labels.join(primary_ids, "session_id", "left_semi")
    labels = (lab_primary.withColumn("cohort", F.lit(PRIMARY))
              .unionByName(lab_extra.withColumn("cohort", F.lit(EXTRA))))
    return events, labels


def cohort_summary(events: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per merged session: cohort, event rows and non-null labels."""
    ev = events.groupBy("session_id").agg(F.first("cohort").alias("cohort"), F.count(F.lit(1)).alias("n_events"))
    lab = labels.groupBy("session_id").agg(F.count("label").alias("n_labels"))
    return ev.join(lab, "session_id", "left").select(
        "session_id", "cohort", "n_events", F.coalesce(F.col("n_labels"), F.lit(0)).cast("long").alias("n_labels"))


def session_cohorts(events: DataFrame, primary_ids: DataFrame) -> DataFrame:
    """Each distinct merged session with ``primary`` or ``extra``."""
    ids = events.select("session_id").distinct()
    flagged = ids.join(primary_ids.select("session_id").distinct().withColumn("_p", F.lit(True)), "session_id", "left")
    return flagged.select("session_id", F.when(F.col("_p"), F.lit(PRIMARY)).otherwise(F.lit(EXTRA)).alias("cohort"))


def fold_training_split(stage_labels: DataFrame, folds: DataFrame, k: int = config.N_FOLDS) -> DataFrame:
    """For each fold and target, the labelled sessions that train and the ones that validate."""
    labelled = stage_labels.filter(F.col("label").isNotNull()).join(
        folds.select("session_id", F.col("fold").alias("session_fold")), "session_id")
    out = labelled.select("session_id", "target", "label", "session_fold",
                          F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    return out.select(F.col("fold").cast("int").alias("fold"), "target", "session_id", "session_fold",
                      F.when(F.col("fold") == F.col("session_fold"), F.lit("valid")).otherwise(F.lit("train")).alias("role"),
                      "label")
