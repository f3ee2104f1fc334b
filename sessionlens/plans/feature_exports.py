"""Feature tables in the shape that other tools ask for."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import matrix as mx
from sessionlens.plans.training_jobs import feature_matrix
from sessionlens.runtime import new_work_dir
from sessionlens.sources.tables import read_events


def column_name(feature: str) -> str:
    """A column name of lower-case letters, digits and underscores for a feature.

    A name that has to be changed gets a checksum of the feature's own name, so that two
    features never share a column and a feature has the same column in every run.
    """
    if re.fullmatch(r"[a-z_][a-z0-9_]*", feature):
        return feature
    return f"f_{re.sub(r'[^a-z0-9]+', '_', feature.lower()).strip('_')}_{zlib.crc32(feature.encode()):08x}"


def widen(long: DataFrame, always: list[str]) -> DataFrame:
    """One row per session and stage, one column per feature of a long matrix.

    Features that are mostly null or constant in a stage are null in all its rows.
    Columns are those in ``always``, then every other feature that some stage keeps.
    """
    kept = mx.select_features(long, mx.feature_order(long)).select("level_group", "feature").persist()
    # One name per feature of the matrix, whose number depends on the rule tables alone.
    others = sorted({r["feature"] for r in kept.select("feature").distinct().collect()} - set(always))
    features = always + others
    # Most values of a matrix are null. Of those, the one feature that every session and stage has keeps their rows.
    filled = long.where(F.col("value").isNotNull() | (F.col("feature") == always[0]))
    marked = filled.join(F.broadcast(kept.withColumn("_kept", F.lit(True))), ["level_group", "feature"], "left")
    wide = (marked.withColumn("value", F.when(F.col("_kept"), F.col("value")))
            .groupBy(*mx.KEYS).pivot("feature", features).agg(F.max("value")))
    return wide.toDF(*mx.KEYS, *map(column_name, features))


def stage_feature_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features worth keeping as one flat row per session and stage, replayed events left out."""
    path = new_work_dir(spark, "wide_features")
    feature_matrix(spark, read_events(spark, data_dir), data_dir, without_replays=True).write.parquet(path)
    return widen(spark.read.parquet(path), [name for name, _ in mx.numeric_feature_order()])
