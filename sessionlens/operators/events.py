"""Per-event operators on the cleaned event log.

The event log is ordered within each session and stage by ``index``, then
``elapsed_time``, then the remaining columns. Steps between consecutive
events come from windows over bounded buckets of consecutive index values
(see :func:`previous_values`), so one very long session never lands in a
single task; the feature aggregations downstream are partial (map-side)
aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.functions.columns import clip, fill_placeholder, id_digit_pair, int_div, safe_div, stage_of_level
from sessionlens.runtime import written

SESSION = "session_id"
STAGE = "level_group"
ORDER = ("index", "elapsed_time")
# Rows equal in index and elapsed_time are ordered by their other columns in
# the table's order (ascending, nulls first), so that every lag is deterministic. All of them
# are needed: among tied rows, the order decides which row receives the step
# from the previous event, and the rows differ in the columns listed here.
TIE_BREAK = ("event_name", "name", "level", "page", "room_coor_x", "room_coor_y", "screen_coor_x", "screen_coor_y",
             "hover_duration", "text", "fqid", "room_fqid", "text_fqid")


# Rows of a stage are cut into buckets of this many consecutive index values;
# every window runs inside one bucket, so no task sorts a whole long stage.
INDEX_BUCKET = 100_000
STEP_COLUMNS = ("elapsed_time", "screen_coor_x", "screen_coor_y")


def _order_cols(order=ORDER + TIE_BREAK):
    return [F.col(c).asc_nulls_first() for c in order]


def stage_window(order=ORDER + TIE_BREAK):
    return Window.partitionBy(SESSION, STAGE).orderBy(*_order_cols(order))


def previous_values(events: DataFrame, columns=STEP_COLUMNS, index_bucket: int = INDEX_BUCKET,
                    order=ORDER + TIE_BREAK) -> DataFrame:
    """Add ``_prev_<c>`` (the value of the previous row of the stage) and ``stage_first``.

    Rows are ordered within (session_id, level_group) by ``order``: index, elapsed_time
    and the tie-break columns. A window over (session, stage, index bucket)
    gives the previous row inside each bucket. For the first row of a bucket
    the previous row is the last row of the nearest earlier bucket, which
    :func:`_bucket_edges` hands on. A very long stage is thus spread over many
    tasks and no window holds more than one bucket.
    """
    keyed = events.withColumn("_bucket", int_div("index", index_bucket))
    w = Window.partitionBy(SESSION, STAGE, "_bucket").orderBy(*_order_cols(order))
    placed = keyed.dropna(subset=[SESSION, STAGE, "_bucket"])
    local = placed.withColumn("_rn", F.row_number().over(w)).withColumns(
        {f"_local_{c}": F.lag(c).over(w) for c in columns})
    joined = local.join(_bucket_edges(keyed, columns, order), [SESSION, STAGE, "_bucket"], "left")
    starts = F.col("_rn") == 1
    out = joined.withColumns({
        f"_prev_{c}": F.when(starts, F.col("_edge").getField(f"_v_{c}")).otherwise(F.col(f"_local_{c}"))
        for c in columns})
    out = out.withColumn("stage_first", starts & F.col("_edge").isNull())
    return out.drop("_bucket", "_rn", "_edge", *[f"_local_{c}" for c in columns])


def _bucket_edges(keyed: DataFrame, columns, order) -> DataFrame:
    """For every bucket but a stage's first, the last row of the bucket before it (``_edge``).

    Most stages have one bucket. Whole rows are compared only at the highest index
    of a bucket that another one follows.
    """
    stage = Window.partitionBy(SESSION, STAGE).orderBy("_bucket")
    ends = (keyed.groupBy(SESSION, STAGE, "_bucket").agg(F.max("index").alias("_end"))
            .withColumn("_next", F.lead("_bucket").over(stage)).filter("_next is not null"))
    ends = written(ends.select(F.col(SESSION).alias("_session"), F.col(STAGE).alias("_stage"), "_end", "_next"), "bucket_ends")
    at_end = ((F.col(SESSION) == F.col("_session")) & (F.col(STAGE) == F.col("_stage"))
              & F.col("index").eqNullSafe(F.col("_end")))
    # The largest struct (fields in order, nulls first) is the bucket's last row.
    return keyed.join(ends, at_end).groupBy(SESSION, STAGE, F.col("_next").alias("_bucket")).agg(F.max(F.struct(
        *[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in columns])).alias("_edge"))


def add_steps(events: DataFrame, lo: int = config.DWELL_MIN, hi: int = config.DWELL_MAX,
              index_bucket: int = INDEX_BUCKET) -> DataFrame:
    """Add dwell, the unclipped clock step and the screen movement of every event.

    ``elapsed_time_diff`` (dwell) is the time since the previous event of the
    stage, 0 on the first row, clipped into [lo, hi] so a clock step back
    gives 0; ``time_step`` is the unclipped step (null on the first row);
    ``location_x_diff`` and ``location_y_diff`` are absolute screen steps,
    null when either end is null; ``stage_first`` marks the stage's first row.
    """
    prev = previous_values(events, STEP_COLUMNS, index_bucket)
    step = F.col("elapsed_time") - F.col("_prev_elapsed_time")
    return (prev
            .withColumn("time_step", step)
            .withColumn("elapsed_time_diff", clip(F.coalesce(step, F.lit(0)), lo, hi).cast("long"))
            .withColumn("location_x_diff", F.abs(F.col("screen_coor_x") - F.col("_prev_screen_coor_x")))
            .withColumn("location_y_diff", F.abs(F.col("screen_coor_y") - F.col("_prev_screen_coor_y")))
            .drop(*[f"_prev_{c}" for c in STEP_COLUMNS]))


def fill_categories(events: DataFrame, columns=config.PLACEHOLDER_COLUMNS) -> DataFrame:
    """Null values of the listed columns become ``<column>_None``."""
    return events.withColumns({c: fill_placeholder(c) for c in columns})


def prepare_events(events: DataFrame, drop_settings: bool = True) -> DataFrame:
    """Dwell, unclipped step, screen movement and filled placeholders for every event.

    Repeated rows stay as separate events. The player settings columns are
    dropped unless ``drop_settings`` is false.
    """
    out = fill_categories(add_steps(events))
    if drop_settings:
        out = out.drop("fullscreen", "hq", "music")
    return out


def event_density(events: DataFrame) -> DataFrame:
    """Absolute events per elapsed millisecond, ``|index / elapsed_time|``; null at time 0."""
    return events.select(SESSION, "index", "elapsed_time",
                         F.abs(safe_div("index", "elapsed_time")).alias("density"))


def _is_closing_checkpoint(closing: Mapping[str, str]) -> Column:
    """Whether a row is the checkpoint that closes its own stage."""
    marker = F.lit(False)
    for stage, fqid in closing.items():
        marker = marker | ((F.col(STAGE) == stage) & (F.col("fqid") == fqid))
    return F.coalesce(marker, F.lit(False))


def finished_stages(events: DataFrame, closing: Mapping[str, str] = config.CLOSING_CHECKPOINTS) -> DataFrame:
    """Each session's stages that have their closing checkpoint."""
    return events.filter(_is_closing_checkpoint(closing)).select(SESSION, STAGE).distinct()


def truncate_after_checkpoint(events: DataFrame,
                              closing: Mapping[str, str] = config.CLOSING_CHECKPOINTS,
                              keep_unfinished: bool = True, log: DataFrame | None = None) -> DataFrame:
    """Keep the rows timed at or before the stage's first closing checkpoint.

    The cut time is the elapsed_time of the stage's first row (by index, then
    elapsed_time) whose fqid is that stage's closing checkpoint. Rows are kept
    by time, so a later row with an earlier clock stays. A stage without the
    checkpoint is kept whole unless ``keep_unfinished`` is false. Checkpoints are
    looked up in ``log``, if given: the same events before columns were added.
    """
    checkpoints = (events if log is None else log).filter(_is_closing_checkpoint(closing))
    cuts = (checkpoints.groupBy(SESSION, STAGE)
            .agg(F.min(F.struct(*[F.col(c) for c in ORDER])).getField("elapsed_time").alias("_cut_time")))
    joined = events.join(written(cuts, "stage_cuts"), [SESSION, STAGE], "left")
    keep = F.col("elapsed_time") <= F.col("_cut_time")
    if keep_unfinished:
        keep = keep | F.col("_cut_time").isNull()
    return joined.filter(F.coalesce(keep, F.lit(False))).drop("_cut_time")


def stage_bounds(events: DataFrame) -> DataFrame:
    """First and last elapsed_time of each session's stages, one row per session.

    Columns ``min_<k>`` and ``max_<k>`` for stage ordinal k = 1, 2, 3.
    """
    aggs = []
    for k, stage in enumerate(config.STAGES, start=1):
        in_stage = F.col(STAGE) == stage
        aggs.append(F.min(F.when(in_stage, F.col("elapsed_time"))).alias(f"min_{k}"))
        aggs.append(F.max(F.when(in_stage, F.col("elapsed_time"))).alias(f"max_{k}"))
    return events.groupBy(SESSION).agg(*aggs)


def stage_transition_gaps(events: DataFrame) -> DataFrame:
    """gap_k: next stage's first clock minus this stage's last, matched by session id."""
    b = stage_bounds(events)
    return b.select(SESSION,
                    (F.col("min_2") - F.col("max_1")).alias("gap_1"),
                    (F.col("min_3") - F.col("max_2")).alias("gap_2"))


def stage_gap_ratios(events: DataFrame) -> DataFrame:
    """Transition gaps over the clock at the end of the following stage; null on zero."""
    b = stage_bounds(events)
    return b.select(SESSION,
                    safe_div(F.col("min_2") - F.col("max_1"), "max_2").alias("ratio_1"),
                    safe_div(F.col("min_3") - F.col("max_2"), "max_3").alias("ratio_2"))


def session_start_parts(events: DataFrame) -> DataFrame:
    """Year, month, day and hour read from digits 1-8 of each distinct session id."""
    ids = events.select(SESSION).distinct()
    return ids.select(SESSION,
                      id_digit_pair(SESSION, 1).alias("year"),
                      id_digit_pair(SESSION, 2).alias("month"),
                      id_digit_pair(SESSION, 3).alias("day"),
                      id_digit_pair(SESSION, 4).alias("hour"))


def repair_text(events: DataFrame, repairs: DataFrame, column: str = "text") -> DataFrame:
    """Whole-value replacement of mis-encoded text from a fixed repair table.

    The repair table is a fixed-size rule table, so it is broadcast; the
    match is exact and byte for byte. ``repaired`` marks replaced rows.
    """
    r = F.broadcast(repairs.select(F.col("old_value").alias("_old"), F.col("new_value").alias("_new")))
    joined = events.join(r, events[column] == r["_old"], "left")
    return (joined
            .withColumn("repaired", F.col("_old").isNotNull())
            .withColumn(column, F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(column)))
            .drop("_old", "_new"))


def clock_reversals(events: DataFrame) -> DataFrame:
    """One row: how many events of a stage have a clock below the previous event's.

    Events tied in index and clock have no step between them, so no other column is sorted.
    """
    timed = previous_values(events.select(SESSION, STAGE, *ORDER), ("elapsed_time",), order=ORDER)
    return timed.agg(F.count_if(F.col("elapsed_time") < F.col("_prev_elapsed_time")).alias("clock_reversal"))


def repeated_rows(events: DataFrame) -> DataFrame:
    """One row: how many rows repeat an earlier one in every column (nulls compare equal).

    Whole rows are only compared where their checksum occurs more than once.
    """
    marked = events.withColumn("_mark", F.xxhash64(*events.columns))
    shared = marked.groupBy("_mark").count().where("count > 1").select("_mark")
    alike = marked.join(written(shared, "repeated_marks"), "_mark", "left_semi").groupBy("_mark", *events.columns).count()
    return alike.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeated_row"))


def quality_checks(events: DataFrame) -> DataFrame:
    """Count the rows that break each basic expectation of the event log."""
    stage_ok = stage_of_level("level")
    checks = events.agg(
        F.count_if(F.col("level").isNull() | (F.col("level") < 0) | (F.col("level") > 22)).alias("level_out_of_range"),
        F.count_if(~F.col(STAGE).eqNullSafe(stage_ok)).alias("stage_mismatch"),
        F.count_if(F.col("elapsed_time") < 0).alias("negative_time"),
        F.count_if(F.col("room_coor_x").isNull() != F.col("room_coor_y").isNull()).alias("coordinate_half_null"),
        F.count_if(F.col("hover_duration").isNotNull()
                   & ~F.coalesce(F.col("event_name").isin("map_hover", "object_hover"), F.lit(False))
                   ).alias("hover_outside_hover"),
        F.count_if(F.col("fqid") == config.FQID_NULL_SENTINEL).alias("fqid_sentinel"),
    ).crossJoin(clock_reversals(events))
    names = ["level_out_of_range", "stage_mismatch", "clock_reversal", "negative_time",
             "coordinate_half_null", "hover_outside_hover", "fqid_sentinel"]
    stack = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    long_checks = checks.selectExpr(f"stack({len(names)}, {stack}) as (check_name, n_rows)")
    long_repeats = repeated_rows(events).select(F.lit("repeated_row").alias("check_name"), F.col("repeated_row").alias("n_rows"))
    return long_repeats.unionByName(long_checks)
