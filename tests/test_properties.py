"""Laws: results ignore input order and partitioning; reshapes round-trip; folds partition sessions."""

from pyspark.sql import functions as F

from compare import rows_of
from sessionlens.operators import cohorts as co
from sessionlens.operators import labels as lb
from sessionlens.plans import event_features as P
from sessionlens.plans import labels_eval as L
from sessionlens.sources.tables import read_events, read_labels


def test_folds_balanced_deterministic_and_seeded(spark, sf001):
    folds = L.assign_folds(spark, sf001)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    n = read_events(spark, sf001).select("session_id").distinct().count()
    assert folds.count() == n and folds.select("session_id").distinct().count() == n
    shuffled = co.assign_folds(co.primary_sessions(read_events(spark, sf001).repartition(7)), 5, 41)
    a = {r["session_id"]: r["fold"] for r in folds.collect()}
    b = {r["session_id"]: r["fold"] for r in shuffled.collect()}
    assert a == b
    other = {r["session_id"]: r["fold"] for r in L.assign_folds(spark, sf001, seed=7).collect()}
    assert other != a


def test_each_labelled_session_validates_once_per_target(spark, sf001):
    split = L.fold_training_split(spark, sf001)
    per = split.filter(F.col("role") == "valid").groupBy("target", "session_id").count()
    assert per.filter(F.col("count") != 1).count() == 0


def test_pivot_unpivot_round_trip(spark, sf001):
    long = lb.parse_label_keys(read_labels(spark, sf001)).filter(F.col("session_id").isNotNull())
    back = lb.unpivot_labels(lb.pivot_labels(long)).filter(F.col("label").isNotNull())
    cols = ["session_id", "target", "label"]
    assert rows_of(back.toPandas(), cols) == rows_of(long.filter(F.col("label").isNotNull()).toPandas(), cols)


def test_summary_ignores_partitioning(spark, sf001, tmp_path):
    path = str(tmp_path / "shuffled")
    read_events(spark, sf001).orderBy(F.rand(3)).repartition(13).write.parquet(f"{path}/game_events.parquet")
    a = P.stage_activity_summary(spark, sf001).toPandas()
    b = P.stage_activity_summary(spark, path).toPandas()
    cols = list(a.columns)
    assert rows_of(a, cols) == rows_of(b, cols)


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {(r[0], r[1], r[2]): r[3] for r in P.stage_distinct_counts(spark, sf001).collect()}
    approx = {(r[0], r[1], r[2]): r[3] for r in P.approx_distinct_counts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v < 10:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_approximate_quantiles_within_rank_error(spark, sf001):
    exact = {(r[0], r[1], r[2], r[3]): r[4] for r in P.dwell_nearest_quantiles(spark, sf001).collect()}
    approx = {(r[0], r[1], r[2], r[3]): r[4] for r in P.approx_dwell_quantiles(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(exact[k] == approx[k] for k in exact)


def test_steps_do_not_depend_on_bucket_size(spark, odd):
    from sessionlens.operators import events as ev

    events = read_events(spark, odd)
    cols = ["session_id", "level_group", "index", "elapsed_time", "screen_coor_x", "time_step",
            "elapsed_time_diff", "location_x_diff", "location_y_diff", "stage_first"]
    small = ev.add_steps(events, index_bucket=7).select(*cols).toPandas()
    whole = ev.add_steps(events, index_bucket=10**12).select(*cols).toPandas()
    assert rows_of(small, cols) == rows_of(whole, cols)
    assert int(small.stage_first.sum()) == events.select("session_id", "level_group").distinct().count()


def test_approximate_quantiles_stay_within_rank_error(spark, sf001):
    from sessionlens.operators import events as ev
    from sessionlens.operators import features as fe

    prepared = ev.prepare_events(read_events(spark, sf001))
    exact = fe.nearest_rank_quantiles(prepared).toPandas()
    approx = fe.approx_rank_quantiles(prepared).toPandas()
    keys = ["session_id", "level_group", "event_name", "p"]
    merged = exact.merge(approx, on=keys, suffixes=("_e", "_a"))
    assert len(merged) == len(exact)
    values = prepared.select("session_id", "level_group", "event_name", "elapsed_time_diff").toPandas()
    for row in merged.itertuples():
        if row.value_e is None or row.value_e != row.value_e:
            assert row.value_a is None or row.value_a != row.value_a
            continue
        group = values[(values.session_id == row.session_id) & (values.level_group == row.level_group)
                       & (values.event_name == row.event_name)].elapsed_time_diff.sort_values().tolist()
        n = len(group)
        target = ((n - 1) * round(row.p * 1000) + 500) // 1000
        ranks = [i for i, v in enumerate(group) if v == row.value_a]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1e-9
