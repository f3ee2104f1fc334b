"""The raw-log chain against a brute-force version built on Python's own parsers."""

import pandas as pd
import pytest

import raw_brute_force as ref
from compare import rows_of
from sessionlens.plans import raw_ingest as R

DECODED = ["file_path", "seq", "session_id", "type", "subtype", "name", "fqid", "room_fqid", "text_fqid", "text",
           "cur_cmd_fqid", "event_custom", "level", "page", "room_x", "room_y", "screen_x", "screen_y",
           "start_time", "end_time", "fullscreen", "hq", "music"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    raw = pd.read_parquet(f"{d}/raw_logs.parquet")
    dec, quarantine = ref.decoded_frame(raw)
    return d, dec, quarantine, ref.clean(dec), pd.read_parquet(f"{d}/outcome_rules.parquet")


def same(sdf, pdf, cols):
    return rows_of(sdf.toPandas(), cols) == rows_of(pdf.astype(object).where(pdf.notna(), None), cols)


def test_decode(spark, case):
    d, dec, _, _, _ = case
    assert same(R.decode_raw_payloads(spark, d), dec, DECODED)


def test_quarantine(spark, case):
    d, _, q, _, _ = case
    assert same(R.quarantined_payloads(spark, d), q, ["file_path", "seq", "session_id", "payload"])


@pytest.mark.parametrize("job,stage,cols", [
    ("exclude_unwanted_events", "excluded", ["file_path", "seq", "session_id", "index"]),
    ("session_clock_rebuild", "clocked", ["file_path", "seq", "session_id", "elapsed_time"]),
    ("trim_closing_dialogue", "trimmed", ["file_path", "seq", "session_id"]),
    ("rebase_on_start_marker", "rebased", ["file_path", "seq", "session_id", "index"]),
])
def test_cleaning_steps(spark, case, job, stage, cols):
    d, _, _, stages, _ = case
    assert same(getattr(R, job)(spark, d), stages[stage], cols)


def test_outcomes(spark, case):
    d, dec, _, _, rules = case
    expected = ref.outcomes(dec.astype(object).where(dec.notna(), None), rules)
    assert same(R.derive_outcome_labels(spark, d), expected, ["session_key", "session_id", "target", "correct"])


def test_conformed_events(spark, case):
    d, _, _, stages, _ = case
    assert same(R.conform_raw_events(spark, d), ref.conform(stages["rebased"].astype(object).where(stages["rebased"].notna(), None)), R.EVENT_COLUMNS)


def test_payload_dialects(spark, case):
    d, *_ = case
    assert same(R.payload_dialect_by_file(spark, d), ref.dialects(pd.read_parquet(f"{d}/raw_logs.parquet")), ["file_path", "json_share", "dialect"])


def test_session_cohorts(spark, case):
    d, _, _, stages, _ = case
    primary = set(pd.read_parquet(f"{d}/game_events.parquet").session_id)
    expected = {s: "primary" if s in primary else "extra" for s in primary | set(stages["rebased"].session_id)}
    rows = R.session_cohorts(spark, d).collect()
    assert len(rows) == len(expected) and {r.session_id: r.cohort for r in rows} == expected


def test_conversion_writes_batches_and_restart_adds_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    events = R.raw_log_conversion(spark, sf001, out)
    direct = R.conform_raw_events(spark, sf001)
    assert events.count() == direct.count()
    assert events.select("session_id", "index").distinct().count() == events.count()
    again = R.raw_log_restart(spark, sf001, out_dir=out)
    assert again.count() == 0
    labels = spark.read.parquet(f"{out}/compacted/labels")
    assert labels.count() == R.derive_outcome_labels(spark, sf001).count()


def test_restart_writes_only_pending_batches(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    all_batches = R.raw_log_restart(spark, sf001, done=[], out_dir=str(tmp_path / "full"))
    ids = sorted(r["batch_id"] for r in all_batches.collect())
    first = R.raw_log_restart(spark, sf001, done=ids[1:], out_dir=out)
    assert [r["batch_id"] for r in first.collect()] == ids[:1]
    rest = R.raw_log_restart(spark, sf001, out_dir=out)
    assert sorted(r["batch_id"] for r in rest.collect()) == ids[1:]
    full = spark.read.parquet(str(tmp_path / "full" / "events"))
    resumed = spark.read.parquet(f"{out}/events")
    cols = [c for c in full.columns]
    assert rows_of(full.toPandas(), cols) == rows_of(resumed.select(*cols).toPandas(), cols)


@pytest.mark.parametrize("step", ["record_batches", "compact"])
def test_a_stopped_run_is_completed_by_the_next(spark, sf001, tmp_path, monkeypatch, step):
    def stop(*args, **kwargs):
        raise InterruptedError(step)

    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    R.raw_log_restart(spark, sf001, out_dir=whole)
    with monkeypatch.context() as patch:
        patch.setattr(R, step, stop)
        with pytest.raises(InterruptedError):
            R.raw_log_restart(spark, sf001, out_dir=stopped)
    R.raw_log_restart(spark, sf001, out_dir=stopped)
    for name in ("events", "labels"):
        want, got = (spark.read.parquet(f"{out}/compacted/{name}") for out in (whole, stopped))
        assert got.count() == want.count() > 0
        assert got.select(*want.columns).exceptAll(want).isEmpty()
    monkeypatch.setattr(R, "compact", stop)
    assert R.raw_log_restart(spark, sf001, out_dir=stopped).isEmpty()
