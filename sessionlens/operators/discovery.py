"""Rule tables derived from the data: story beats, value lists and text repairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.functions.columns import int_div
from sessionlens.functions.encoding import BEYOND_ASCII, readable
from sessionlens.operators.events import SESSION, STAGE, finished_stages
from sessionlens.operators.screening import running_counts

MARKER = "text_fqid"
LISTED_COLUMNS = ("text", "fqid", "room_fqid")


def marker_times(events: DataFrame, closing: Mapping[str, str] = config.CLOSING_CHECKPOINTS) -> DataFrame:
    """When each session first met each dialogue marker of the stages it finished: ``time`` on the game clock."""
    seen = events.where(F.col(MARKER).isNotNull()).join(finished_stages(events, closing), [SESSION, STAGE], "left_semi")
    return seen.groupBy(SESSION, STAGE, MARKER).agg(F.min("elapsed_time").alias("time"))


def usual_order(times: DataFrame, finished: DataFrame, min_share: float) -> DataFrame:
    """Markers that at least ``min_share`` of a stage's finishing sessions met, numbered by their median time.

    Medians come from running counts over ranges of times, so no task holds the
    times of all sessions. Ties go by code point.
    """
    keys = [STAGE, MARKER]
    totals = finished.groupBy(STAGE).agg(F.count(F.lit(1)).alias("_total"))
    common = times.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).join(totals, STAGE).where(F.col("_n") / F.col("_total") >= min_share)
    counts = running_counts(times.select(*keys, F.col("time").alias("value"), F.lit(True).alias("in_a")), keys).join(common, keys)

    def holds(rank):
        return ((F.col("upto_a") - F.col("n_a") <= rank) & (rank < F.col("upto_a"))).cast("int")

    middle = holds(int_div(F.col("_n") - 1, 2)) + holds(int_div(F.col("_n"), 2))
    medians = counts.groupBy(*keys).agg((F.sum(F.col("value") * middle) / 2).alias("_median"))
    # One row per marker that most sessions share, so a stage's markers fit in one task.
    return medians.select(*keys, (F.row_number().over(Window.partitionBy(STAGE).orderBy("_median", MARKER)) - 1).alias("position"))


def story_beats(times: DataFrame, markers: DataFrame) -> DataFrame:
    """Neighbouring markers of each stage, with how many sessions met both and the share that met them in this order."""
    following = F.lead(MARKER).over(Window.partitionBy(STAGE).orderBy("position"))
    pairs = markers.select(F.col(STAGE).alias("stage"), "position", F.col(MARKER).alias("from_marker"), following.alias("to_marker"))
    # A session has at most one row per marker here.
    own = Window.partitionBy(SESSION, STAGE).orderBy("position")
    steps = times.join(markers, [STAGE, MARKER]).select(
        F.col(STAGE).alias("stage"), "position", (F.lead("position").over(own) == F.col("position") + 1).alias("_both"),
        (F.col("time") < F.lead("time").over(own)).cast("int").alias("_rising"))
    seen = steps.where("_both").groupBy("stage", "position").agg(F.count(F.lit(1)).alias("_n"), F.avg("_rising").alias("in_order"))
    return pairs.where("to_marker is not null").join(seen, ["stage", "position"], "left").select(
        "stage", "position", "from_marker", "to_marker", F.coalesce("_n", F.lit(0)).cast("long").alias("n_sessions"), "in_order")


def value_lists(events: DataFrame, closing: Mapping[str, str] = config.CLOSING_CHECKPOINTS) -> DataFrame:
    """The distinct texts, objects and rooms of each stage in finished plays, numbered by code point, null last."""
    played = events.join(finished_stages(events, closing), [SESSION, STAGE], "left_semi")
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in LISTED_COLUMNS]))
    values = played.select(F.col(STAGE).alias("stage"), named.alias("_v")).select("stage", "_v.*").distinct()
    order = Window.partitionBy("stage", "column_name").orderBy(F.col("value").asc_nulls_last())
    return values.select("stage", "column_name", (F.row_number().over(order) - 1).alias("position"), "value")


def text_repairs(event_texts: DataFrame, raw_texts: DataFrame, known: DataFrame) -> DataFrame:
    """Each distinct mis-encoded ``text`` of two sources with its readable form, its rows in either, and the repair ``known`` for it.

    Plain ASCII lines are left out at once, and the readable form is built once per distinct text.
    """
    both = event_texts.select("text", F.lit(1).alias("e"), F.lit(0).alias("r")).unionByName(
        raw_texts.select("text", F.lit(0).alias("e"), F.lit(1).alias("r")))
    counts = both.where(F.col("text").rlike(BEYOND_ASCII)).groupBy(F.col("text").alias("old_value")).agg(
        F.sum("e").alias("n_events"), F.sum("r").alias("n_raw"))
    found = counts.withColumn("new_value", readable(F.col("old_value"))).where("new_value is not null")
    listed = known.groupBy("old_value").agg(F.max("new_value").alias("known_value"))
    return found.join(listed, "old_value", "left").select("old_value", "new_value", "n_events", "n_raw", "known_value")
