"""Label, cohort, fold and evaluation jobs over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.operators import cohorts as co
from sessionlens.operators import labels as lb
from sessionlens.sources.tables import read_events, read_labels


def label_key_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long label table with keys split into session id and target."""
    return lb.parse_label_keys(read_labels(spark, data_dir))


def pivot_labels_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled session with correct_1 .. correct_18."""
    return lb.pivot_labels(lb.parse_label_keys(read_labels(spark, data_dir)))


def attach_stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session and stage paired with the labels of the targets that stage serves."""
    return lb.attach_stage_labels(read_events(spark, data_dir), lb.parse_label_keys(read_labels(spark, data_dir)))


def assign_folds(spark: SparkSession, data_dir: str, k: int = config.N_FOLDS,
                 seed: int = config.FOLD_SEED) -> DataFrame:
    """Balanced seeded folds over the sessions of the event log (all primary)."""
    return co.assign_folds(co.primary_sessions(read_events(spark, data_dir)), k, seed)


def fold_training_split(spark: SparkSession, data_dir: str, k: int = config.N_FOLDS,
                        seed: int = config.FOLD_SEED) -> DataFrame:
    """Train and validation roles per fold and target for every labelled session."""
    events = read_events(spark, data_dir)
    stage_labels = lb.attach_stage_labels(events, lb.parse_label_keys(read_labels(spark, data_dir)))
    folds = co.assign_folds(co.primary_sessions(events), k, seed)
    return co.fold_training_split(stage_labels, folds, k)


def primary_label_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled (session, target) cells of sessions present in the event log."""
    labels = lb.parse_label_keys(read_labels(spark, data_dir)).filter(F.col("label").isNotNull())
    ids = read_events(spark, data_dir).select("session_id").distinct()
    return labels.join(ids, "session_id", "left_semi")
