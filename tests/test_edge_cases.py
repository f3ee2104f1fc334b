"""Hand-computed cases for the decisions that give wrong numbers without an error."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.functions import payload as pl
from sessionlens.operators import events as ev
from sessionlens.operators import features as fe
from sessionlens.operators import labels as lb
from sessionlens.operators import matrix as mx
from sessionlens.operators import raw as rw
from sessionlens.sources.tables import EVENT_SCHEMA


def events_df(spark, rows):
    """Events from partial dicts; unspecified columns are null (settings 0)."""
    full = []
    for r in rows:
        base = {f.name: None for f in EVENT_SCHEMA.fields}
        base.update({"session_id": 1, "level": 0, "level_group": "0-4", "event_name": "map_click", "name": "basic",
                     "room_fqid": "r", "fullscreen": 0, "hq": 0, "music": 0})
        base.update(r)
        full.append(tuple(base[f.name] for f in EVENT_SCHEMA.fields))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def test_dwell_clips_and_reversals_count_unclipped(spark):
    df = events_df(spark, [{"index": i, "elapsed_time": t} for i, t in enumerate([0, 100, 50, 2_000_000_000])])
    out = ev.prepare_events(df).orderBy("index").select("elapsed_time_diff").collect()
    assert [r[0] for r in out] == [0, 100, 0, 1_000_000_000]
    rev = fe.clock_reversal_counts(ev.prepare_events(df)).first()["n_reversals"]
    assert rev == 1


def test_movement_is_null_when_either_end_is_null(spark):
    xs = [10.0, None, 30.0, 25.0]
    df = events_df(spark, [{"index": i, "elapsed_time": i, "screen_coor_x": x, "screen_coor_y": 0.0}
                           for i, x in enumerate(xs)])
    out = ev.prepare_events(df).orderBy("index").select("location_x_diff").collect()
    assert [r[0] for r in out] == [None, None, None, 5.0]


def test_idle_threshold_is_strict(spark):
    df = events_df(spark, [{"index": 0, "elapsed_time": 0}, {"index": 1, "elapsed_time": 10_000},
                           {"index": 2, "elapsed_time": 20_001}])
    counts = {r["threshold_ms"]: r["n_over"] for r in fe.idle_gap_counts(ev.prepare_events(df)).collect()}
    assert counts[10_000] == 1


def test_nearest_rank_quantiles(spark):
    df = events_df(spark, [{"index": 0, "elapsed_time": 0, "event_name": "checkpoint"}]
                   + [{"index": i, "elapsed_time": i * (i + 1) // 2, "event_name": "map_click"} for i in range(1, 11)])
    q = fe.nearest_rank_quantiles(ev.prepare_events(df)).filter(F.col("event_name") == "map_click")
    got = {r["p"]: r["value"] for r in q.collect()}
    assert [got[p] for p in (0.1, 0.3, 0.7, 0.9)] == [2, 4, 7, 9]


def test_absent_and_single_categories(spark):
    df = events_df(spark, [{"index": 0, "elapsed_time": 0, "event_name": "map_click"}])
    stats = {(r["column_name"], r["value"]): r for r in fe.category_dwell_stats(ev.prepare_events(df)).collect()}
    assert stats[("event_name", "map_click")]["n"] == 1 and stats[("event_name", "map_click")]["std"] is None
    absent = stats[("event_name", "person_click")]
    assert absent["n"] == 0 and absent["mean"] is None and absent["median"] is None
    assert len(stats) == 17


def test_box_edges_are_misses_and_both_null_is_not(spark):
    boxes = spark.createDataFrame([("object", "ledger", 0.0, 10.0, 0.0, 10.0)],
                                  "kind string, box_key string, x0 double, x1 double, y0 double, y1 double")
    df = events_df(spark, [
        {"index": 0, "elapsed_time": 0, "fqid": "ledger", "room_coor_x": 5.0, "room_coor_y": 5.0},
        {"index": 1, "elapsed_time": 1, "fqid": "ledger", "room_coor_x": 10.0, "room_coor_y": 5.0},
        {"index": 2, "elapsed_time": 2, "fqid": "ledger"},
        {"index": 3, "elapsed_time": 3, "fqid": "ledger", "room_coor_x": 1.0},
    ])
    out = fe.click_misses(ev.prepare_events(df), boxes, "object").first()
    assert out["n_misses"] == 2


def test_milestone_gap_may_be_negative(spark):
    pairs = spark.createDataFrame([("0-4", 0, "a", "b")], "stage string, position int, from_marker string, to_marker string")
    df = events_df(spark, [{"index": 0, "elapsed_time": 10, "text_fqid": "a"},
                           {"index": 1, "elapsed_time": 40, "text_fqid": "a"},
                           {"index": 2, "elapsed_time": 30, "text_fqid": "b"}])
    assert fe.milestone_gaps(df, pairs).first()["duration"] == -10


def test_constant_and_null_profiles(spark):
    rows = [(i, "0-4", "f", None if i < 9 else 5.0) for i in range(10)]
    rows += [(i, "0-4", "g", 5.0) for i in range(10)]
    rows += [(i, "0-4", "h", None) for i in range(10)]
    long = spark.createDataFrame(rows, "session_id long, level_group string, feature string, value double")
    prof = {r["feature"]: r for r in mx.feature_profile(long).collect()}
    assert prof["f"]["n_values"] == 2 and prof["g"]["n_values"] == 1 and prof["h"]["n_values"] == 1
    assert prof["f"]["null_share"] == pytest.approx(0.9)
    nulls = {r["feature"]: r["mostly_null"] for r in mx.null_profile(long).collect()}
    assert nulls == {"f": False, "g": False, "h": True}


def test_outcome_rules(spark):
    rules = spark.createDataFrame([(1, "ok1", True), (1, "bad1", False)], "target int, marker string, is_ok boolean")
    decoded = spark.createDataFrame([(1, "ok1"), (2, "ok1"), (2, "bad1"), (3, "bad1"), (4, "x")],
                                    "session_id long, cur_cmd_fqid string")
    out = {r["session_id"]: r["correct"] for r in lb.derive_outcomes(decoded, rules, targets=(1,)).collect()}
    assert out == {1: 1.0, 2: 0.0, 3: None, 4: None}


def test_pivot_places_by_target_number(spark):
    labels = spark.createDataFrame([("7_q1", 1), ("7_q3", 0), ("bad", 1)], "session_id string, correct int")
    parsed = lb.parse_label_keys(labels)
    assert parsed.filter(F.col("session_id").isNull()).count() == 1
    wide = lb.pivot_labels(parsed).first()
    assert (wide["correct_1"], wide["correct_2"], wide["correct_3"]) == (1, None, 0)


def test_payload_dialects(spark):
    # Made-up payloads of both dialects, one cut off mid-way.
    rows = [("{'a': 'x', 'text': 'I said \"no\", didn\\'t I?'}",), ("{'text': None}",), ("{'text': 'None'}",),
            ('{"text": "the word None", "fullscreen": true}',), ("{bad",), ('{"text": "x", "fqid": "y"',)]
    df = spark.createDataFrame(rows, "payload string")
    dec = df.withColumn("_d", pl.decode_payload(F.col("payload"))).withColumn(
        "ok", F.col("_d").isNotNull())
    got = [(r["ok"], r["_d"]["text"] if r["ok"] else None) for r in dec.collect()]
    assert got == [(True, 'I said "no", didn\'t I?'), (True, None), (True, "None"), (True, "the word None"),
                   (False, None), (False, None)]


def test_client_times_and_exact_milliseconds(spark):
    from sessionlens.functions.times import parse_client_time
    df = spark.createDataFrame([("2024-01-01 00:00:00.000",), ("2024-01-01T00:00:01.001Z",),
                                ("0000-00-00 00:00:00",), ("",), (None,)], "t string")
    ts = [r[0] for r in df.select(parse_client_time(F.col("t"))).collect()]
    assert ts[2:] == [None, None, None]
    assert (ts[1] - ts[0]) == dt.timedelta(seconds=1, milliseconds=1)


def test_exclusions_are_null_safe(spark):
    decoded = spark.createDataFrame(
        [("f", 1, 9, "choice", None), ("f", 2, 9, "basic", None), ("f", 3, 9, None, None), ("f", 4, 9, "basic", "act2_end")],
        "file_path string, seq long, session_id long, name string, fqid string")
    for c in ("type", "subtype", "room_fqid", "event_custom", "level"):
        decoded = decoded.withColumn(c, F.lit(None).cast("int" if c in ("event_custom", "level") else "string"))
    out = rw.exclude_and_number(decoded).orderBy("seq").select("seq", "index").collect()
    assert [(r[0], r[1]) for r in out] == [(2, 0), (3, 1)]


def test_reader_rejects_missing_or_mistyped_columns(spark, sf001, tmp_path):
    from sessionlens.sources.tables import SchemaMismatch, read_events

    events = read_events(spark, sf001)
    events.drop("hq").write.parquet(str(tmp_path / "missing" / "game_events.parquet"))
    events.withColumn("level", F.col("level").cast("string")).write.parquet(
        str(tmp_path / "mistyped" / "game_events.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column hq"):
        read_events(spark, str(tmp_path / "missing"))
    with pytest.raises(SchemaMismatch, match="column level is string"):
        read_events(spark, str(tmp_path / "mistyped"))
