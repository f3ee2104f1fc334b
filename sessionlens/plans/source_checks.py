"""Jobs that compare the two event sources and derive the rule tables that other jobs need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import discovery as di
from sessionlens.operators import labels as lb
from sessionlens.operators.agreement import column_agreement
from sessionlens.operators.events import finished_stages
from sessionlens.plans.raw_ingest import converted, decode_raw_payloads
from sessionlens.runtime import new_work_dir, written
from sessionlens.sources.tables import EVENT_COLUMNS, read_events, read_labels, read_rules, table_path

EVENT_KEYS = ("session_id", "index")
LABEL_KEYS = ("session_id", "target")


def conversion_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the raw-log conversion reproduces the official events and labels of sessions that both sources hold.

    A session whose events the conversion loses still counts, among the rows that only the official side has.
    """
    events, outcomes, _, _ = converted(spark, data_dir, persist_dir=new_work_dir(spark, "conversion_agreement"))
    official = read_events(spark, data_dir)
    shared = written(official.select("session_id").distinct().join(outcomes.select("session_id").distinct(), "session_id"), "shared_sessions")

    def of_shared(rows: DataFrame) -> DataFrame:
        return rows.join(shared, "session_id", "left_semi")

    columns = [c for c in EVENT_COLUMNS if c not in EVENT_KEYS]
    by_event = column_agreement(of_shared(official).distinct(), of_shared(events.select(*EVENT_COLUMNS)), EVENT_KEYS, columns)
    answers, derived = (of_shared(x).where("label is not null").withColumnRenamed("label", "correct")
                        for x in (lb.parse_label_keys(read_labels(spark, data_dir)), lb.outcome_long_labels(outcomes)))
    return by_event.unionByName(column_agreement(answers, derived, LABEL_KEYS, ["correct"]))


def rule_table_discovery(spark: SparkSession, data_dir: str, min_share: float = 0.9, out_dir: str | None = None) -> DataFrame:
    """Story beats of a game without rule tables, from the order in which most finishing sessions met its dialogue.

    Writes ``milestone_pairs`` and ``stage_vocab`` tables under ``out_dir``, in the form that
    :func:`sessionlens.sources.tables.read_rules` reads.
    """
    out_dir = out_dir or new_work_dir(spark, "rule_tables")
    events = read_events(spark, data_dir)
    di.marker_times(events).write.parquet(f"{out_dir}/marker_times")
    times = spark.read.parquet(f"{out_dir}/marker_times")
    di.usual_order(times, finished_stages(events), min_share).write.parquet(f"{out_dir}/markers")
    di.story_beats(times, spark.read.parquet(f"{out_dir}/markers")).write.parquet(f"{out_dir}/story_beats")
    beats = spark.read.parquet(f"{out_dir}/story_beats")
    beats.select("stage", "position", "from_marker", "to_marker").write.parquet(table_path(out_dir, "milestone_pairs"))
    di.value_lists(events).write.parquet(table_path(out_dir, "stage_vocab"))
    return beats


def text_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All mis-encoded dialogue lines of both logs with their readable form, to complete the table of text repairs."""
    return di.text_repairs(read_events(spark, data_dir).select("text"), decode_raw_payloads(spark, data_dir).select("text"),
                           read_rules(spark, data_dir, "text_repairs")).select(
        "old_value", "new_value", F.col("n_events").cast("long"), F.col("n_raw").cast("long"), "known_value")
