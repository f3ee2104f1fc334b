"""Costly steps run once, and joins with small tables leave the large side where it is."""

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import cohorts as co
from sessionlens.operators import events as ev
from sessionlens.operators import features as fe
from sessionlens.operators import raw as rw
from sessionlens.plans import raw_ingest, source_checks
from sessionlens.sources.tables import RAW_LOG_SCHEMA
from test_edge_cases import events_df


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [raw_ingest.merge_extra_cohort, raw_ingest.trim_closing_dialogue])
def test_jobs_on_raw_lines_decode_them_once(spark, sf001, job):
    assert "from_json" not in plan(job(spark, sf001))


@pytest.fixture
def small_broadcasts(spark):
    """A limit that real sizes of small tables stay below, but estimates from their large sources don't."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_are_not_shuffled_to_skip_small_files(spark, tmp_path, small_broadcasts):
    # Made-up log lines: two large files and one of a single line.
    ids = spark.range(20_001).withColumn("file", F.when(F.col("id") == 20_000, "c").otherwise(F.when(F.col("id") % 2 == 0, "a").otherwise("b")))
    lines = ids.select(F.lit("batch").alias("batch_id"), F.col("file").alias("file_path"), F.col("id").alias("seq"), F.col("id").alias("session_id"),
                       F.lit("").alias("timestamp"), F.sha2(F.col("id").cast("string"), 256).alias("event_data"), F.lit("").alias("client_time"),
                       F.lit("").alias("event_data_complex"), F.lit(1).alias("app_version"))
    lines.write.parquet(str(tmp_path / "lines"))
    kept = rw.skip_small_files(rw.harmonize_layouts(spark.read.schema(RAW_LOG_SCHEMA).parquet(str(tmp_path / "lines"))))
    assert "BroadcastHashJoin" in plan(kept) and "SortMergeJoin" not in plan(kept)
    assert {r["file_path"]: r["count"] for r in kept.groupBy("file_path").count().collect()} == {"a": 10_000, "b": 10_000}


def test_extra_events_are_not_shuffled_to_find_their_sessions(spark, tmp_path, small_broadcasts):
    events = spark.range(20_000).select((F.col("id") % 4).alias("session_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    events.write.parquet(str(tmp_path / "events"))
    stored = spark.read.parquet(str(tmp_path / "events"))
    labels = spark.createDataFrame([(s, 1, 1) for s in range(4)], "session_id long, target int, label int")
    merged, _ = co.merge_cohorts(stored.where("session_id < 2"), labels, stored, labels)
    assert "SortMergeJoin" not in plan(merged)
    assert {(r.session_id, r.cohort): r["count"] for r in merged.groupBy("session_id", "cohort").count().collect()} == {
        (0, co.PRIMARY): 5_000, (1, co.PRIMARY): 5_000, (2, co.EXTRA): 5_000, (3, co.EXTRA): 5_000}


def test_agreement_moves_no_rows_to_find_shared_sessions(spark, sf001, small_broadcasts):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    joins = [line for line in plan(source_checks.conversion_agreement(spark, sf001)).split("\n") if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_quality_report_sorts_and_groups_no_whole_rows(spark):
    rows = [{"index": i, "elapsed_time": t, "text": "made-up line"} for i, t in ((0, 5), (1, 9), (1, 9), (1, 7), (2, 3), (3, None))]
    events = events_df(spark, rows)
    assert ev.clock_reversals(events).first().clock_reversal == 1
    sorts = [line for line in plan(ev.clock_reversals(events)).split("\n") if "Sort " in line]
    assert sorts and not any("text" in line for line in sorts)
    assert ev.repeated_rows(events).first().repeated_row == 1
    counts = {r.check_name: r.n_rows for r in ev.quality_checks(events).collect()}
    assert counts["clock_reversal"] == 1 and counts["repeated_row"] == 1 and len(counts) == 8


def test_events_build_one_entry_per_column_not_per_value(spark):
    entries, grid = fe._category_entries(("map_click", "checkpoint", "map_hover"), ("basic", "close"))
    assert len(entries) == 2 and len(grid) == 5


def test_steps_and_cuts_look_at_few_whole_rows(spark, small_broadcasts):
    # Made-up stages: one is replayed after its checkpoint, one has none, and one spans two ranges of the index.
    rows = [{"index": i, "elapsed_time": 10 * i, "fqid": "act1_end_c" if i == 2 else "desk"} for i in range(5)]
    rows += [{"session_id": 2, "index": i, "elapsed_time": 10 * i} for i in (0, 1, 250_000)]
    events = events_df(spark, rows)
    kept = ev.truncate_after_checkpoint(events)
    assert "BroadcastHashJoin" in plan(kept) and "SortMergeJoin" not in plan(kept)
    assert sorted((r.session_id, r["index"]) for r in kept.collect()) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 250_000)]
    steps = ev.add_steps(events)
    assert "BroadcastHashJoin" in plan(steps)
    assert {(r.session_id, r["index"]): r.time_step for r in steps.collect() if r.session_id == 2} == {(2, 0): None, (2, 1): 10, (2, 250_000): 2_499_990}


def test_event_keys_are_found_without_a_function_per_element(spark):
    prepared = ev.prepare_events(events_df(spark, [{"index": 0, "elapsed_time": 0}]))
    for stats in (fe.movement_stats, fe.category_dwell_stats, fe.level_dwell_stats, fe.keyword_group_dwell):
        assert "lambda" not in plan(stats(prepared))
