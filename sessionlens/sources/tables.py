"""Readers for the event log, labels, raw logs and rule tables.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sessionlens.runtime import apply_session_conf

EVENT_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("index", T.LongType()),
    T.StructField("elapsed_time", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("page", T.FloatType()),
    T.StructField("room_coor_x", T.DoubleType()),
    T.StructField("room_coor_y", T.DoubleType()),
    T.StructField("screen_coor_x", T.DoubleType()),
    T.StructField("screen_coor_y", T.DoubleType()),
    T.StructField("hover_duration", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("fqid", T.StringType()),
    T.StructField("room_fqid", T.StringType()),
    T.StructField("text_fqid", T.StringType()),
    T.StructField("fullscreen", T.IntegerType()),
    T.StructField("hq", T.IntegerType()),
    T.StructField("music", T.IntegerType()),
    T.StructField("level_group", T.StringType()),
])
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

LABEL_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("correct", T.IntegerType()),
])

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("event_data", T.StringType()),
    T.StructField("client_time", T.StringType()),
    T.StructField("event_data_complex", T.StringType()),
    T.StructField("app_version", T.IntegerType()),
])

RULE_SCHEMAS = {
    "stage_vocab": T.StructType([
        T.StructField("stage", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "milestone_pairs": T.StructType([
        T.StructField("stage", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("from_marker", T.StringType()),
        T.StructField("to_marker", T.StringType()),
    ]),
    "outcome_rules": T.StructType([
        T.StructField("target", T.IntegerType()),
        T.StructField("marker", T.StringType()),
        T.StructField("is_ok", T.BooleanType()),
    ]),
    "click_boxes": T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("box_key", T.StringType()),
        T.StructField("x0", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y0", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
    ]),
    "text_repairs": T.StructType([
        T.StructField("old_value", T.StringType()),
        T.StructField("new_value", T.StringType()),
    ]),
}

TABLE_SCHEMAS = {
    "game_events": EVENT_SCHEMA,
    "answer_labels": LABEL_SCHEMA,
    "raw_logs": RAW_LOG_SCHEMA,
    **RULE_SCHEMAS,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table; with ``validate`` the declared schema is enforced.

    Also pins the session options the operators rely on (UTC clock, adaptive
    execution, see :data:`sessionlens.runtime.SESSION_CONF`).
    """
    apply_session_conf(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    expected = TABLE_SCHEMAS.get(name)
    if expected is not None and validate:
        check_schema(df, expected, name)
        df = df.select(*[f.name for f in expected.fields])
    return df


def read_events(spark: SparkSession, data_dir: str, name: str = "game_events") -> DataFrame:
    """The 20-column event log; fails on a missing or mistyped column."""
    return read_table(spark, data_dir, name)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "answer_labels")


def read_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_logs")


def read_rules(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
