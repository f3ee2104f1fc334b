"""Feature-table and training jobs: profiles, selection, chained cross-validated
boosted trees, batch scoring, diagnostics and the whole training run.

A training run writes under one run folder (by default a fresh folder of the
shared work root): the feature table, one model per fold and target, the
out-of-fold scores after each target (so a stopped run resumes at the next
target), the truth and score matrices, the feature manifest and the settings
with the final score.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.operators import cohorts as co
from sessionlens.operators import evaluation as evl
from sessionlens.operators import events as ev
from sessionlens.operators import labels as lb
from sessionlens.operators import matrix as mx
from sessionlens.operators import training as tr
from sessionlens.runtime import apply_session_conf, new_work_dir, work_root
from sessionlens.sources.tables import read_events, read_labels, read_rules

KEYS = ("session_id", "level_group")


# ---------------------------------------------------------------------------
# Profiles and selection over the numeric summary features.
# ---------------------------------------------------------------------------

def _numeric_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.numeric_summary_long(ev.prepare_events(read_events(spark, data_dir)))


def _numeric_order(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(mx.numeric_feature_order(), "feature string, rank int")


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.null_profile(_numeric_long(spark, data_dir))


def constant_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.constant_profile(_numeric_long(spark, data_dir))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.select_features(_numeric_long(spark, data_dir), _numeric_order(spark))


# ---------------------------------------------------------------------------
# The full feature matrix and the training table.
# ---------------------------------------------------------------------------

def feature_matrix(spark: SparkSession, events: DataFrame, data_dir: str,
                   families: Sequence[str] | None = None, without_replays: bool = False) -> DataFrame:
    """Long feature matrix of ``events``.

    The prepared events are written once, because every family reads them.
    ``without_replays`` leaves out what follows a stage's closing checkpoint; the
    steps between events are taken before that.
    """
    path = new_work_dir(spark, "prepared_events")
    prepared = ev.prepare_events(events)
    if without_replays:
        prepared, events = ev.truncate_after_checkpoint(prepared, log=events), ev.truncate_after_checkpoint(events)
    prepared.write.parquet(path)
    prepared = spark.read.parquet(path)
    return mx.session_feature_matrix(
        prepared, vocab=read_rules(spark, data_dir, "stage_vocab"), pairs=read_rules(spark, data_dir, "milestone_pairs"),
        boxes=read_rules(spark, data_dir, "click_boxes"), events=events, families=families)


def session_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature family as long rows (session_id, level_group, feature, value)."""
    return feature_matrix(spark, read_events(spark, data_dir), data_dir)


def kept_features(selection: DataFrame) -> dict[str, list[str]]:
    """Each stage's kept feature names in order."""
    kept: dict[str, list[str]] = {}
    for r in selection.orderBy("level_group", "position").collect():
        kept.setdefault(r["level_group"], []).append(r["feature"])
    return kept


def build_training_table(spark: SparkSession, events: DataFrame, labels: DataFrame, cohorts: DataFrame,
                         data_dir: str, out_dir: str, families: Sequence[str] | None = None,
                         k: int = config.N_FOLDS, seed: int = config.FOLD_SEED):
    """Feature rows per session and stage, pruned, labelled and folded; written under ``out_dir``.

    Returns (table, kept) where ``table`` has session_id, level_group, cohort,
    fold, features (array of the stage's kept feature values, in ``kept``
    order) and labels (map of target to label), and ``kept`` maps each stage
    to its ordered feature names.
    """
    long = feature_matrix(spark, events, data_dir, families)
    long.write.mode("overwrite").parquet(f"{out_dir}/feature_matrix")
    long = spark.read.parquet(f"{out_dir}/feature_matrix")
    selection = mx.select_features(long, mx.feature_order(long))
    selection.write.mode("overwrite").parquet(f"{out_dir}/selection")
    selection = spark.read.parquet(f"{out_dir}/selection")
    kept = kept_features(selection)
    # Every family emits each of its features for every (session, stage), so
    # sorting the kept values by position gives an array aligned with ``kept``.
    # The selection has one row per (stage, feature) of the spec: a fixed size.
    fv = (long.join(F.broadcast(selection), ["level_group", "feature"])
          .groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("_fv")))
    feats = fv.select(*KEYS, F.transform("_fv", lambda x: x["value"]).alias("features"))
    stage_labels = lb.attach_stage_labels(events, labels)
    label_maps = (stage_labels.groupBy(*KEYS)
                  .agg(F.map_from_entries(F.collect_list(F.struct("target", "label"))).alias("labels")))
    folds = co.assign_folds(cohorts, k, seed)
    table = (events.select(*KEYS).distinct()
             .join(feats, list(KEYS), "left")
             .join(label_maps, list(KEYS), "left")
             .join(folds, "session_id"))
    table.write.mode("overwrite").parquet(f"{out_dir}/training_table")
    return spark.read.parquet(f"{out_dir}/training_table"), kept


def _primary_inputs(spark: SparkSession, data_dir: str):
    apply_session_conf(spark)
    events = read_events(spark, data_dir)
    labels = lb.parse_label_keys(read_labels(spark, data_dir)).filter(F.col("session_id").isNotNull())
    cohorts = co.primary_sessions(events)
    return events, labels, cohorts


def training_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job: one pruned, labelled, folded feature row per session and stage."""
    out_dir = out_dir or new_work_dir(spark, "training_table")
    events, labels, cohorts = _primary_inputs(spark, data_dir)
    table, _ = build_training_table(spark, events, labels, cohorts, data_dir, out_dir)
    return table


# ---------------------------------------------------------------------------
# Chained features and the feature manifest.
# ---------------------------------------------------------------------------

def chained_names(q: int, stage: str, n_targets: int = config.N_TARGETS) -> list[str]:
    names = [f"score_{t}" for t in range(1, q)] + [f"bin_{t}" for t in range(1, q)]
    if q > 2:
        names += [f"sum_{i}" for i in range(2, min(n_targets - 1, q - 1) + 1)]
    if stage in ("5-12", "13-22"):
        names.append("gap_1")
    if stage == "13-22":
        names.append("gap_2")
    return names


def chained_values(q: int, stage: str, s: Column, n_targets: int = config.N_TARGETS,
                   cutoff: float = config.SCORE_CUTOFF) -> list[Column]:
    """Columns in :func:`chained_names` order from the score array ``s`` and gap columns."""
    vals = [s[t - 1] for t in range(1, q)]
    vals += [F.when(s[t - 1].isNotNull(), (s[t - 1] > cutoff).cast("double")) for t in range(1, q)]
    if q > 2:
        for i in range(2, min(n_targets - 1, q - 1) + 1):
            vals.append(F.aggregate(F.slice(s, q - i, i), F.lit(0.0), lambda acc, x: acc + x))
    if stage in ("5-12", "13-22"):
        vals.append(F.col("gap_1").cast("double"))
    if stage == "13-22":
        vals.append(F.col("gap_2").cast("double"))
    return vals


MANIFEST_SCHEMA = "target int, position int, feature string"


def manifest_rows(kept: dict[str, list[str]], targets=config.TARGETS) -> list[tuple[int, int, str]]:
    rows = []
    for q in targets:
        stage = config.stage_of_target(q)
        names = list(kept.get(stage, [])) + chained_names(q, stage)
        rows += [(q, i, n) for i, n in enumerate(names)]
    return rows


def _write_report(spark: SparkSession, out_dir: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/report")


def feature_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered model inputs per target, using the numeric-summary feature selection.

    The settings are written beside it; the score stays empty until a training run has one.
    """
    df = spark.createDataFrame(manifest_rows(kept_features(feature_selection(spark, data_dir))), MANIFEST_SCHEMA)
    out_dir = out_dir or new_work_dir(spark, "feature_manifest")
    df.write.mode("overwrite").json(f"{out_dir}/manifest")
    _write_report(spark, out_dir, {"settings": asdict(tr.CHAIN_SETTINGS), "f1": None})
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{out_dir}/manifest")


# ---------------------------------------------------------------------------
# Model inputs and the chained cross-validated run.
# ---------------------------------------------------------------------------

def _score_array(oof: DataFrame | None, n_targets: int = config.N_TARGETS) -> DataFrame | None:
    if oof is None:
        return None
    wide = oof.groupBy("session_id").pivot("target", list(range(1, n_targets + 1))).agg(F.max("score"))
    return wide.select("session_id", F.array(*[F.col(str(t)).cast("double") for t in range(1, n_targets + 1)])
                       .alias("s"))


def _stage_rows(table: DataFrame, stage: str, scores: DataFrame | None, gaps: DataFrame) -> DataFrame:
    """A stage's rows with the session's gaps and ``s``, the array of its earlier scores."""
    rows = table.filter(F.col("level_group") == stage).join(gaps, "session_id", "left")
    unknown = F.array_repeat(F.lit(None).cast("double"), config.N_TARGETS)
    arr = _score_array(scores)
    if arr is None:
        return rows.withColumn("s", unknown)
    return rows.join(arr, "session_id", "left").withColumn("s", F.coalesce("s", unknown))


def input_vector(q: int, kept: dict[str, list[str]], s: Column) -> Column:
    """The inputs of target q's models, in the order of its manifest, from ``features``, the gaps and scores ``s``."""
    stage = config.stage_of_target(q)
    k = len(kept.get(stage, []))
    own = F.coalesce(F.col("features"), F.array_repeat(F.lit(None).cast("double"), k))
    return tr.array_vector(F.concat(own, F.array(*chained_values(q, stage, s))), k + len(chained_names(q, stage)))


def target_rows(table: DataFrame, q: int, kept: dict[str, list[str]], scores: DataFrame | None,
                gaps: DataFrame) -> DataFrame:
    """Labelled model input rows of target q: session_id, fold, label, label_d, features (vector)."""
    labelled = table.withColumn("label", F.col("labels")[q].cast("int")).filter(F.col("label").isNotNull())
    rows = _stage_rows(labelled, config.stage_of_target(q), scores, gaps)
    return rows.select("session_id", "fold", "label", F.col("label").cast("double").alias("label_d"),
                       input_vector(q, kept, F.col("s")).alias("features"))


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether the writing of a table has finished."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A table whose writing has finished; null if it hasn't, or never began."""
    return spark.read.parquet(path) if _finished(spark, path) else None


def chained_cv(spark: SparkSession, table: DataFrame, kept: dict[str, list[str]], gaps: DataFrame,
               run_dir: str, settings: tr.TreeSettings, targets=config.TARGETS,
               k: int = config.N_FOLDS) -> DataFrame:
    """Out-of-fold scores for every target in order, each fed the earlier targets' scores.

    After each target its scores are written to ``run_dir/oof/target=<q>``;
    a rerun with the same folder reads finished targets back instead of
    fitting them again.
    """
    oof_so_far: DataFrame | None = None
    for q in targets:
        path = f"{run_dir}/oof/target={q}"
        done = _read_or_none(spark, path)
        if done is None:
            rows = target_rows(table, q, kept, oof_so_far, gaps)
            rows = rows.persist()
            present = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
            models = tr.fit_folds(tr.classifier(settings), rows, present, f"{run_dir}/models/target={q}", settings)
            scored = tr.out_of_fold_scores(models, rows).withColumn("target", F.lit(q))
            scored.select("session_id", "target", "fold", "label", "score").write.mode("overwrite").parquet(path)
            rows.unpersist()
            done = spark.read.parquet(path)
        done = done.withColumn("target", F.lit(q).cast("int")).select("session_id", "target", "fold", "label", "score")
        oof_so_far = done if oof_so_far is None else oof_so_far.unionByName(done)
    return spark.read.parquet(f"{run_dir}/oof").select(
        "session_id", F.col("target").cast("int"), F.col("fold").cast("int"), F.col("label").cast("int"), "score")


def _table_once(spark, events, labels, cohorts, data_dir, run_dir, families):
    """The run's training table: reused when a finished one exists in ``run_dir``."""
    table = _read_or_none(spark, f"{run_dir}/training_table")
    selection = _read_or_none(spark, f"{run_dir}/selection")
    if table is None or selection is None:
        return build_training_table(spark, events, labels, cohorts, data_dir, run_dir, families)
    return table, kept_features(selection)


def _stage_gaps_once(spark: SparkSession, events: DataFrame, run_dir: str) -> DataFrame:
    """The run's stage gaps, written once for all its targets."""
    path = f"{run_dir}/stage_gaps"
    if not _finished(spark, path):
        ev.stage_transition_gaps(events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _content_mark(df: DataFrame) -> list[int]:
    """Row count and an order-free checksum of all values."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).bitwiseAND(0xFFFFFFFF)).alias("sum")).first()
    return [row.n, row["sum"] or 0]


def _code_mark() -> str:
    """Checksum of the package's source, so that changed code never continues an older run."""
    root = resources.files("sessionlens")
    files = sorted(p for folder in ("", "sources", "operators", "functions", "plans") for p in (root / folder).iterdir() if p.name.endswith(".py"))
    return hashlib.sha1(b"".join(p.read_bytes() for p in files)).hexdigest()


def default_run_dir(spark: SparkSession, data_dir: str, events: DataFrame, labels: DataFrame, *options) -> str:
    """Run folder named by everything that the results depend on.

    The same data, settings and code find the steps that an earlier or stopped run
    has finished; a change in any of them starts a new run.
    """
    rules = [_content_mark(read_rules(spark, data_dir, name)) for name in ("stage_vocab", "milestone_pairs", "click_boxes")]
    marks = [_code_mark(), _content_mark(events), _content_mark(labels), rules, *options]
    return f"{work_root(spark)}/training_run/{hashlib.sha1(json.dumps(marks, sort_keys=True).encode()).hexdigest()[:16]}"


def run_training(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                 settings: tr.TreeSettings | None = None, families: Sequence[str] | None = None,
                 with_extra: bool = False, targets=config.TARGETS, without_replays: bool = False):
    """Features, pruning, folds and the chained run; returns (oof, table, kept, run_dir, cohorts).

    Finished steps (feature table, per-target scores) found in the run folder
    are reused, which is how a stopped run resumes; see :func:`default_run_dir`.
    Extra sessions take part in training only if all their labels are known.
    ``without_replays`` cuts each stage at its closing checkpoint before anything
    is computed from it.
    """
    settings = settings or tr.CHAIN_SETTINGS
    if with_extra:
        from sessionlens.plans.raw_ingest import merged_training_data
        events, labels = merged_training_data(spark, data_dir, full_only=True)
        # Written once: the extra sessions are converted from raw lines, and the run reads them many times.
        merged = new_work_dir(spark, "merged_cohorts")
        events.write.parquet(f"{merged}/events")
        labels.write.parquet(f"{merged}/labels")
        events, labels = spark.read.parquet(f"{merged}/events"), spark.read.parquet(f"{merged}/labels").drop("cohort")
        cohorts = events.select("session_id", "cohort").distinct()
        events = events.drop("cohort")
    else:
        events, labels, cohorts = _primary_inputs(spark, data_dir)
    if without_replays:
        events = ev.truncate_after_checkpoint(events)
    run_dir = run_dir or default_run_dir(spark, data_dir, events, labels, asdict(settings), with_extra, list(families or ()), list(targets))
    table, kept = _table_once(spark, events, labels, cohorts, data_dir, run_dir, families)
    gaps = _stage_gaps_once(spark, events, run_dir)
    oof = chained_cv(spark, table, kept, gaps, run_dir, settings, targets)
    if not _finished(spark, f"{run_dir}/manifest"):
        spark.createDataFrame(manifest_rows(kept, targets), MANIFEST_SCHEMA).write.mode("overwrite").json(f"{run_dir}/manifest")
    evl.oof_matrix(oof).write.mode("overwrite").parquet(f"{run_dir}/matrices")
    return oof, table, kept, run_dir, cohorts


def chained_cv_training(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        settings: tr.TreeSettings | None = None) -> DataFrame:
    """Chained cross-validated out-of-fold scores for all 18 targets."""
    oof, *_ = run_training(spark, data_dir, run_dir, settings)
    return oof


def save_score(spark: SparkSession, cells: DataFrame, run_dir: str, settings: tr.TreeSettings, data_dir: str) -> dict:
    """Choose the best threshold over scored cells; write its F1, per target too, and the settings, and return them."""
    cells = cells.persist()
    threshold = float(evl.best_threshold(evl.threshold_sweep(cells)).first()["threshold"])
    pooled = evl.pooled_macro_f1(cells, threshold).first()
    evl.per_target_f1(cells, threshold).write.mode("overwrite").parquet(f"{run_dir}/per_target_f1")
    report = {"threshold": threshold, "f1": float(pooled["f1"]), "n_cells": int(pooled["n_cells"]),
              "settings": asdict(settings), "data_dir": data_dir}
    _write_report(spark, run_dir, report)
    cells.unpersist()
    return report


def full_training_run(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      settings: tr.TreeSettings | None = None, with_extra: bool = False) -> DataFrame:
    """Whole training job; one row with the chosen threshold, its macro F1 and the primary cell count."""
    settings = settings or tr.CHAIN_SETTINGS
    oof, _, _, run_dir, cohorts = run_training(spark, data_dir, run_dir, settings, with_extra=with_extra)
    cells = evl.primary_cells(oof, cohorts.filter(F.col("cohort") == co.PRIMARY))
    report = save_score(spark, cells, run_dir, settings, data_dir)
    return spark.createDataFrame([(report["threshold"], report["f1"], report["n_cells"])],
                                 "threshold double, f1 double, n_cells bigint")


def extra_cohort_training(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          settings: tr.TreeSettings | None = None, targets: Sequence[int] = config.TARGETS) -> DataFrame:
    """Out-of-fold scores of the primary sessions, from models that fully labelled raw-log sessions help to train.

    ``n_extra`` is the number of such extra sessions that played the target's stage.
    Their own scores only serve as inputs of later targets.
    """
    settings = settings or tr.CHAIN_SETTINGS
    oof, table, _, run_dir, cohorts = run_training(spark, data_dir, run_dir, settings, with_extra=True, targets=targets)
    cells = evl.primary_cells(oof, cohorts.filter(F.col("cohort") == co.PRIMARY))
    evl.oof_matrix(cells).write.mode("overwrite").parquet(f"{run_dir}/primary_matrices")
    save_score(spark, cells, run_dir, settings, data_dir)
    played = {r["level_group"]: r["count"] for r in table.filter(F.col("cohort") == co.EXTRA).groupBy("level_group").count().collect()}
    counts = F.create_map(*[F.lit(x) for q in config.TARGETS for x in (q, played.get(config.stage_of_target(q), 0))])
    return cells.select("session_id", "target", "fold", "label", "score", counts[F.col("target")].cast("long").alias("n_extra"))


def model_diagnostics(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      settings: tr.TreeSettings | None = None) -> DataFrame:
    """Feature importances and kept tree counts of every fold and target model of a run."""
    oof, table, kept, run_dir, _ = run_training(spark, data_dir, run_dir, settings)
    rows = []
    for q in config.TARGETS:
        stage = config.stage_of_target(q)
        names = list(kept.get(stage, [])) + chained_names(q, stage)
        for f in range(config.N_FOLDS):
            model = tr.load_classifier(f"{run_dir}/models/target={q}/fold={f}")
            n = tr.n_trees(model)
            rows += [(q, f, name, imp, n) for name, imp in tr.importances(model, names)]
    return spark.createDataFrame(rows, "target int, fold int, feature string, importance double, n_trees int")


def score_with_saved_models(spark: SparkSession, table: DataFrame, kept: dict[str, list[str]], gaps: DataFrame, run_dir: str,
                            out_dir: str, targets: Sequence[int] = config.TARGETS) -> DataFrame:
    """Each fold's scores of all rows of ``table``, from a run's saved models: session_id, target, fold, score.

    For fold f, target q uses as chained inputs the scores that the fold-f models
    of earlier targets gave the same session. A stage's targets are scored in one
    pass over its rows, each row carrying its scores from target to target. Scores
    are written under ``out_dir``.
    """
    def score_stage(f: int, stage: str, prior: DataFrame | None) -> str:
        rows = _stage_rows(table, stage, prior, gaps)
        carried = ["session_id", "features", "gap_1", "gap_2"]
        known = {t: f"s_{t}" for t in range(1, config.N_TARGETS + 1)}
        rows = rows.select(*carried, *[F.col("s")[t - 1].alias(name) for t, name in known.items()])
        for q in by_stage[stage]:
            model = tr.load_classifier(f"{run_dir}/models/target={q}/fold={f}").setFeaturesCol("inputs")
            pred = model.transform(rows.withColumn("inputs", input_vector(q, kept, F.array(*known.values()))))
            rows = pred.select(*carried, *[tr.positive_probability(pred).alias(name) if t == q else name for t, name in known.items()])
        path = f"{out_dir}/fold={f}/stage={config.STAGES.index(stage)}"
        rows.select("session_id", F.explode(F.array(*[F.struct(F.lit(q).alias("target"), F.col(known[q]).alias("score"))
                                                      for q in by_stage[stage]])).alias("of")).select(
            "session_id", "of.target", "of.score").write.mode("overwrite").parquet(path)
        return path

    def score_fold(f: int) -> list[str]:
        paths: list[str] = []
        for stage in by_stage:
            paths.append(score_stage(f, stage, spark.read.parquet(*paths) if paths else None))
        return paths

    by_stage = {stage: of_stage for stage in config.STAGES if (of_stage := [q for q in targets if config.stage_of_target(q) == stage])}
    with ThreadPoolExecutor(max_workers=config.N_FOLDS) as pool:
        written = [path for paths in pool.map(score_fold, range(config.N_FOLDS)) for path in paths]
    return spark.read.option("basePath", out_dir).parquet(*written).select(
        "session_id", F.col("target").cast("int"), F.col("fold").cast("int"), "score")


def batch_scoring(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                  settings: tr.TreeSettings | None = None) -> DataFrame:
    """Score every session of each target's stage with each saved fold model."""
    _, table, kept, run_dir, _ = run_training(spark, data_dir, run_dir, settings)
    gaps = spark.read.parquet(f"{run_dir}/stage_gaps")
    return score_with_saved_models(spark, table, kept, gaps, run_dir, f"{run_dir}/batch_scores")


# ---------------------------------------------------------------------------
# Answers of sessions, from their play up to each stage's closing checkpoint.
# ---------------------------------------------------------------------------

def scoring_table(spark: SparkSession, events: DataFrame, data_dir: str, kept: dict[str, list[str]]) -> DataFrame:
    """Feature rows of sessions that a run has not seen, with the inputs that its models know.

    Like a training table, but without labels and folds.
    """
    positions = [(stage, name, i) for stage, names in kept.items() for i, name in enumerate(names)]
    wanted = spark.createDataFrame(positions, "level_group string, feature string, position int")
    values = (feature_matrix(spark, events, data_dir).join(F.broadcast(wanted), ["level_group", "feature"])
              .groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("values")))
    return values.select(*KEYS, F.lit(None).cast("int").alias("fold"), F.transform("values", lambda x: x["value"]).alias("features"),
                         F.lit(None).cast("map<int, int>").alias("labels"))


def answers(scores: DataFrame, finished: DataFrame, threshold: float) -> DataFrame:
    """Mean score over the folds and the answer it stands for, for each target whose stage was finished."""
    stages = F.create_map(*[F.lit(x) for q in config.TARGETS for x in (q, config.stage_of_target(q))])
    means = scores.groupBy("session_id", "target").agg(F.avg("score").alias("score")).withColumn("level_group", stages[F.col("target")])
    return means.join(finished, list(KEYS), "left_semi").select(
        F.concat_ws("_q", "session_id", "target").alias("session_key"), "session_id", "target", "score",
        F.lit(threshold).alias("threshold"), (F.col("score") > threshold).cast("int").alias("correct"))


def predict_answers(spark: SparkSession, events: DataFrame, data_dir: str, run_dir: str, out_dir: str,
                    targets: Sequence[int] = config.TARGETS) -> DataFrame:
    """Quiz answers of any sessions, from the models that a finished run ``without_replays`` has saved."""
    played = ev.truncate_after_checkpoint(events)
    kept = kept_features(spark.read.parquet(f"{run_dir}/selection"))
    table = scoring_table(spark, played, data_dir, kept)
    table.write.parquet(f"{out_dir}/table")
    ev.stage_transition_gaps(played).write.parquet(f"{out_dir}/stage_gaps")
    scores = score_with_saved_models(spark, spark.read.parquet(f"{out_dir}/table"), kept, spark.read.parquet(f"{out_dir}/stage_gaps"),
                                     run_dir, f"{out_dir}/scores", targets)
    oof = spark.read.parquet(f"{run_dir}/oof")
    threshold = float(evl.best_threshold(evl.threshold_sweep(oof)).first()["threshold"])
    answers(scores, ev.finished_stages(events), threshold).write.parquet(f"{out_dir}/answers")
    return spark.read.parquet(f"{out_dir}/answers")


def quiz_answer_predictions(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            settings: tr.TreeSettings | None = None) -> DataFrame:
    """Each session's quiz answers, predicted from its play up to each stage's closing checkpoint.

    Models and threshold come from a training run that leaves out replayed events too.
    """
    *_, run_dir, _ = run_training(spark, data_dir, run_dir, settings, without_replays=True)
    return predict_answers(spark, read_events(spark, data_dir), data_dir, run_dir, new_work_dir(spark, "answers"))


def compare_model_inputs(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per target and position, the input saved at training, the one that scoring uses, and whether they match.

    A trained target without a saved list is an error.
    """
    saved = spark.read.schema(MANIFEST_SCHEMA).json(f"{run_dir}/manifest").withColumnRenamed("feature", "trained_feature")
    targets = sorted(r["target"] for r in spark.read.parquet(f"{run_dir}/oof").select("target").distinct().collect())
    unlisted = set(targets) - {r["target"] for r in saved.select("target").distinct().collect()}
    if unlisted:
        raise ValueError(f"no saved feature list for targets {sorted(unlisted)}")
    used = manifest_rows(kept_features(spark.read.parquet(f"{run_dir}/selection")), targets)
    scored = spark.createDataFrame(used, MANIFEST_SCHEMA).withColumnRenamed("feature", "scored_feature")
    return saved.join(scored, ["target", "position"], "full").select(
        "target", "position", "trained_feature", "scored_feature",
        F.col("trained_feature").eqNullSafe(F.col("scored_feature")).alias("matches"))


def batch_scoring_manifest(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           settings: tr.TreeSettings | None = None) -> DataFrame:
    """Checks that batch scoring gives a saved run's models the inputs that they were trained on."""
    _, _, _, run_dir, _ = run_training(spark, data_dir, run_dir, settings)
    return compare_model_inputs(spark, run_dir)


# ---------------------------------------------------------------------------
# Single-target models on the three summary families.
# ---------------------------------------------------------------------------

SUMMARY_FAMILIES = ("activity", "numeric", "category")


def _summary_setup(spark: SparkSession, data_dir: str, q: int, run_dir: str):
    events, labels, cohorts = _primary_inputs(spark, data_dir)
    table, kept = build_training_table(spark, events, labels, cohorts, data_dir, run_dir, SUMMARY_FAMILIES)
    stage = config.stage_of_target(q)
    names = kept.get(stage, [])
    base = table.filter(F.col("level_group") == stage).withColumn("label", F.col("labels")[q].cast("int"))
    rows = base.select("session_id", "fold", "label", F.col("label").cast("double").alias("label_d"),
                       tr.array_vector(F.col("features"), len(names)).alias("features"))
    return rows, names


def cross_validated_target_scores(spark: SparkSession, data_dir: str, target: int = 1,
                                  run_dir: str | None = None, settings: tr.TreeSettings | None = None) -> DataFrame:
    """Out-of-fold scores of one target from a k-fold boosted-tree classifier."""
    run_dir = run_dir or new_work_dir(spark, "cv_target")
    settings = settings or tr.CHAIN_SETTINGS
    rows, _ = _summary_setup(spark, data_dir, target, run_dir)
    labelled = rows.filter(F.col("label").isNotNull()).persist()
    folds = sorted(r["fold"] for r in labelled.select("fold").distinct().collect())
    models = tr.fit_folds(tr.classifier(settings), labelled, folds, f"{run_dir}/models", settings)
    oof = tr.out_of_fold_scores(models, labelled)
    oof.write.mode("overwrite").parquet(f"{run_dir}/oof")
    labelled.unpersist()
    return spark.read.parquet(f"{run_dir}/oof").select(
        "session_id", F.lit(target).cast("int").alias("target"), F.col("fold").cast("int"),
        F.col("label").cast("int"), "score")


def _holdout_fit(spark, data_dir, target, run_dir, settings, est_kind):
    run_dir = run_dir or new_work_dir(spark, f"fit_{est_kind}")
    settings = settings or tr.TreeSettings()
    rows, _ = _summary_setup(spark, data_dir, target, run_dir)
    labelled = tr.packed(rows.filter(F.col("label").isNotNull()))
    est = tr.classifier(settings) if est_kind == "classifier" else tr.regressor(settings)
    model = tr.fit_with_patience(est, labelled.filter("fold != 0"), labelled.filter("fold = 0"), settings)
    model.write().overwrite().save(f"{run_dir}/model")
    spark.createDataFrame([(target, tr.n_trees(model))], "target int, n_trees int").write.mode(
        "overwrite").json(f"{run_dir}/trees")
    return model, rows, run_dir


def fit_target_classifier(spark: SparkSession, data_dir: str, target: int = 1, run_dir: str | None = None,
                          settings: tr.TreeSettings | None = None) -> DataFrame:
    """Classifier on folds 1-4, stopped early on fold 0; scores every session of the stage."""
    model, rows, _ = _holdout_fit(spark, data_dir, target, run_dir, settings, "classifier")
    pred = model.transform(rows)
    return pred.select("session_id", "label", tr.positive_probability(pred).alias("score"))


def fit_target_regressor(spark: SparkSession, data_dir: str, target: int = 1, run_dir: str | None = None,
                         settings: tr.TreeSettings | None = None) -> DataFrame:
    """Squared-error boosted regression on the 0/1 label; raw, unclipped predictions."""
    model, rows, _ = _holdout_fit(spark, data_dir, target, run_dir, settings, "regressor")
    pred = model.transform(rows)
    return pred.select("session_id", "label", F.col("prediction").cast("double").alias("prediction"))
