"""Event-log jobs: each reads the tables from ``data_dir`` and returns a DataFrame.

These are the entry points a data team schedules; each composes the
operators in :mod:`sessionlens.operators.events` and
:mod:`sessionlens.operators.features` over the whole event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import events as ev
from sessionlens.operators import features as fe
from sessionlens.sources.tables import read_events, read_rules


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prepare_events(read_events(spark, data_dir))


def prepare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in stage order with dwell, screen movement and filled placeholders."""
    return _prepared(spark, data_dir).select(
        "session_id", "index", "level_group", "elapsed_time", "elapsed_time_diff",
        "location_x_diff", "location_y_diff", "fqid", "text_fqid")


def stage_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events, of how many objects, and where the time went, per session and stage."""
    return fe.stage_activity_summary(_prepared(spark, data_dir))


def stage_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.stage_distinct_counts(_prepared(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.approx_distinct_counts(_prepared(spark, data_dir))


def stage_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.stage_numeric_summary(_prepared(spark, data_dir))


def stage_medians_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.stage_medians_and_spread(_prepared(spark, data_dir))


def category_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.category_dwell_stats(_prepared(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.category_shares(_prepared(spark, data_dir))


def dwell_nearest_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.nearest_rank_quantiles(_prepared(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.approx_rank_quantiles(_prepared(spark, data_dir))


def level_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.level_dwell_stats(_prepared(spark, data_dir))


def movement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.movement_stats(_prepared(spark, data_dir))


def clock_reversal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.clock_reversal_counts(_prepared(spark, data_dir))


def idle_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.idle_gap_counts(_prepared(spark, data_dir))


def object_click_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.click_misses(_prepared(spark, data_dir), read_rules(spark, data_dir, "click_boxes"), "object")


def person_click_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    # The person rule reads the raw fqid (not the filled placeholder).
    prepared = ev.add_steps(read_events(spark, data_dir))
    return fe.click_misses(prepared, read_rules(spark, data_dir, "click_boxes"), "person")


def keyword_group_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.keyword_group_dwell(_prepared(spark, data_dir))


def vocabulary_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.vocabulary_dwell_stats(_prepared(spark, data_dir), read_rules(spark, data_dir, "stage_vocab"))


def milestone_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.milestone_gaps(read_events(spark, data_dir), read_rules(spark, data_dir, "milestone_pairs"))


def milestone_gap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.milestone_gap_totals(read_events(spark, data_dir), read_rules(spark, data_dir, "milestone_pairs"))


def screen_extent_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.screen_extent_ratio(read_events(spark, data_dir))


def session_start_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.session_start_parts(read_events(spark, data_dir))


def event_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_density(read_events(spark, data_dir))


def truncate_after_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.truncate_after_checkpoint(read_events(spark, data_dir)).select(
        "session_id", "index", "elapsed_time", "level_group", "event_name", "fqid")


def stage_transition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.stage_transition_gaps(read_events(spark, data_dir))


def stage_gap_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.stage_gap_ratios(read_events(spark, data_dir))


def repair_mis_encoded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    repaired = ev.repair_text(read_events(spark, data_dir), read_rules(spark, data_dir, "text_repairs"))
    return repaired.select("session_id", "index", "text", "repaired")


def event_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows breaking each expectation; reading enforces the 20-column schema."""
    return ev.quality_checks(read_events(spark, data_dir))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimum slice: per session and stage activity, the library's flagship query."""
    return stage_activity_summary(spark, data_dir).orderBy("session_id", F.col("level_group"))
