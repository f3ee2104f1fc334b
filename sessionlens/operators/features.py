"""Session feature families, computed long and widened only at the edge.

Every family answers "for each session and stage, and each key of the
family, what are the statistics of a measure over the matching events?".
Instead of thousands of filtered aggregates in one wide ``agg`` (which
Catalyst cannot fold into a group-by), each event is exploded into the keys
it belongs to and one ``groupBy(session_id, level_group, key)`` computes all
statistics. Keys with no events still get a row: the first event of each
(session, stage) also emits one placeholder per key of the family, carrying a
null measure, so absent keys come out with count 0 and null statistics
without any grid join.

The input of every family is the output of
:func:`sessionlens.operators.events.prepare_events`. Every aggregation is
partial: rows are combined map-side before the shuffle, so a very long
session is summarised across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.functions.columns import int_div, safe_div

SESSION = "session_id"
STAGE = "level_group"
KEYS = (SESSION, STAGE)


def _first_row() -> Column:
    return F.col("stage_first")


def _member_array(entries: Sequence[tuple[Column, dict[str, Column]]], key_fields: Sequence[str],
                  measure: Column, key_types: Mapping[str, str]) -> Column:
    """Array of key structs that a row belongs to, each with the row's measure."""
    parts = []
    for cond, key in entries:
        fields = [F.lit(None).cast(key_types[f]).alias(f) if key.get(f) is None else key[f].cast(key_types[f]).alias(f)
                  for f in key_fields]
        parts.append(_array_if(cond, F.struct(*fields, measure.alias("m"), F.lit(True).alias("real"))))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _array_if(cond: Column, *items: Column) -> Column:
    """The items where ``cond`` holds, else none. Without a function per element, Spark compiles the whole pass over the events."""
    items = F.array(*items)
    return F.when(cond, items).otherwise(F.slice(items, 1, 0))


def _placeholder_array(grid_by_stage: Mapping[str | None, Sequence[dict]], key_fields: Sequence[str],
                       measure_type: str, key_types: Mapping[str, str]) -> Column:
    """Placeholder structs (null measure) for every key of the row's stage on its first row, none on others."""

    def lit_structs(keys: Sequence[dict]) -> Column:
        return F.array(*[
            F.struct(*[F.lit(k.get(f)).cast(key_types[f]).alias(f) for f in key_fields],
                     F.lit(None).cast(measure_type).alias("m"), F.lit(False).alias("real"))
            for k in keys])

    if None in grid_by_stage:
        per_stage = lit_structs(grid_by_stage[None])
    else:
        per_stage = None
        for stage, keys in grid_by_stage.items():
            cond = F.col(STAGE) == stage
            per_stage = (F.when(cond, lit_structs(keys)) if per_stage is None
                         else per_stage.when(cond, lit_structs(keys)))
    none = F.slice(lit_structs(next(iter(grid_by_stage.values()))[:1]), 1, 0)
    return F.when(_first_row(), per_stage).otherwise(none)


def _stats(measure: Column, stats: Sequence[str]) -> list[Column]:
    out = []
    for s in stats:
        if s == "n":
            out.append(F.count(measure).alias("n"))
        elif s == "n_rows":
            out.append(F.count_if(F.col("k.real")).alias("n"))
        elif s == "mean":
            out.append(F.avg(measure).alias("mean"))
        elif s == "sum":
            out.append(F.sum(measure).alias("sum"))
        elif s == "max":
            out.append(F.max(measure).alias("max"))
        elif s == "min":
            out.append(F.min(measure).alias("min"))
        elif s == "median":
            out.append(F.median(measure).alias("median"))
        elif s == "std":
            out.append(F.stddev_samp(measure).alias("std"))
        else:
            raise ValueError(f"unknown statistic {s}")
    return out


def keyed_stats(prepared: DataFrame, entries, key_fields: Sequence[str], key_types: Mapping[str, str],
                measure: Column, measure_type: str, grid_by_stage: Mapping[str | None, Sequence[dict]],
                stats: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    members = _member_array(entries, key_fields, measure, key_types)
    placeholders = _placeholder_array(grid_by_stage, key_fields, measure_type, key_types)
    exploded = prepared.select(*KEYS, F.explode(F.concat(members, placeholders)).alias("k"))
    m = F.col("k.m")
    return (exploded.groupBy(*KEYS, *[F.col(f"k.{f}").alias(f) for f in key_fields])
            .agg(*_stats(m, stats), *extra_aggs))


# ---------------------------------------------------------------------------
# Per-stage summaries (one row per session and stage).
# ---------------------------------------------------------------------------

def stage_activity_summary(prepared: DataFrame, idle_ms: int = config.IDLE_THRESHOLDS_MS[0]) -> DataFrame:
    """Events, distinct objects, dwell total and maximum, idle count and mean hover per stage."""
    d = F.col("elapsed_time_diff")
    return prepared.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.size(F.collect_set("fqid")).cast("long").alias("n_fqids"),
        F.sum(d).alias("dwell_total"),
        F.max(d).alias("dwell_max"),
        F.count_if(d > idle_ms).alias("n_idle"),
        F.avg("hover_duration").alias("hover_mean"),
    )


def _unpivot(df: DataFrame, ids: Sequence[str], groups: Sequence[tuple[str, Sequence[str]]],
             label: str, value_names: Sequence[str]) -> DataFrame:
    """Stack per-column groups of wide statistics into rows labelled by column."""
    parts = []
    for name, cols in groups:
        parts.append(f"'{name}', " + ", ".join(f"`{c}`" for c in cols))
    expr = f"stack({len(groups)}, {', '.join(parts)}) as ({label}, {', '.join(value_names)})"
    return df.selectExpr(*[f"`{i}`" for i in ids], expr)


def stage_distinct_counts(prepared: DataFrame, columns=config.CATEGORY_COLUMNS) -> DataFrame:
    """Exact distinct non-null values of each category column per session and stage."""
    wide = prepared.groupBy(*KEYS).agg(*[F.size(F.collect_set(c)).cast("long").alias(c) for c in columns])
    return _unpivot(wide, KEYS, [(c, [c]) for c in columns], "column_name", ["n_distinct"])


def approx_distinct_counts(prepared: DataFrame, columns=config.CATEGORY_COLUMNS, log2_slots: int = 14) -> DataFrame:
    """Distinct counts per session and stage from mergeable HyperLogLog sketches.

    A sketch of 2^14 slots has a standard error below 1 %, and is exact while it
    holds few values.
    """
    wide = prepared.groupBy(*KEYS).agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_slots)).alias(c) for c in columns])
    wide = wide.select(*KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])
    return _unpivot(wide, KEYS, [(c, [c]) for c in columns], "column_name", ["n_distinct"])


def stage_numeric_summary(prepared: DataFrame, columns=config.NUMERIC_COLUMNS) -> DataFrame:
    """Mean, minimum and maximum of each numeric column per session and stage (long)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = prepared.groupBy(*KEYS).agg(*aggs)
    return _unpivot(wide, KEYS, [(c, [f"{c}__mean", f"{c}__min", f"{c}__max"]) for c in columns],
                    "column_name", ["mean", "min", "max"])


def stage_medians_and_spread(prepared: DataFrame, columns=config.NUMERIC_COLUMNS) -> DataFrame:
    """Exact median and sample standard deviation of each numeric column per session and stage."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.median(v).alias(f"{c}__median"), F.stddev_samp(v).alias(f"{c}__std")]
    wide = prepared.groupBy(*KEYS).agg(*aggs)
    return _unpivot(wide, KEYS, [(c, [f"{c}__median", f"{c}__std"]) for c in columns],
                    "column_name", ["median", "std"])


def clock_reversal_counts(prepared: DataFrame) -> DataFrame:
    """Rows whose clock is below the previous row's (unclipped step < 0)."""
    return prepared.groupBy(*KEYS).agg(F.count_if(F.col("time_step") < 0).alias("n_reversals"))


def idle_gap_counts(prepared: DataFrame, thresholds=config.IDLE_THRESHOLDS_MS) -> DataFrame:
    """Rows with dwell strictly above each idle threshold (long: one row per threshold)."""
    d = F.col("elapsed_time_diff")
    wide = prepared.groupBy(*KEYS).agg(*[F.count_if(d > t).alias(f"t{t}") for t in thresholds])
    parts = ", ".join(f"cast({t} as bigint), t{t}" for t in thresholds)
    return wide.selectExpr(*KEYS, f"stack({len(thresholds)}, {parts}) as (threshold_ms, n_over)")


def screen_extent_ratio(events: DataFrame) -> DataFrame:
    """Largest screen y over largest screen x; null when either is missing or x is 0."""
    return events.groupBy(*KEYS).agg(
        safe_div(F.max("screen_coor_y"), F.max("screen_coor_x")).alias("ratio"))


# ---------------------------------------------------------------------------
# Keyed families.
# ---------------------------------------------------------------------------

def _category_entries(event_names, click_names):
    # One entry per column, not per value: every event builds the whole array of entries.
    entries = [(F.col(c).isin(list(values)), {"column_name": F.lit(c), "value": F.col(c)})
               for c, values in (("event_name", event_names), ("name", click_names))]
    grid = [{"column_name": "event_name", "value": v} for v in event_names]
    grid += [{"column_name": "name", "value": v} for v in click_names]
    return entries, grid


_CAT_TYPES = {"column_name": "string", "value": "string"}


def category_dwell_stats(prepared: DataFrame, event_names=config.EVENT_NAMES,
                         click_names=config.CLICK_NAMES) -> DataFrame:
    """Dwell n, mean, max, min, median and sample std per event name and click name."""
    entries, grid = _category_entries(event_names, click_names)
    out = keyed_stats(prepared, entries, ["column_name", "value"], _CAT_TYPES,
                      F.col("elapsed_time_diff"), "bigint", {None: grid},
                      ["n", "mean", "max", "min", "median", "std"])
    return out.select(*KEYS, "column_name", "value", "n", "mean", "max", "min", "median", "std")


def category_shares(prepared: DataFrame, event_names=config.EVENT_NAMES,
                    click_names=config.CLICK_NAMES) -> DataFrame:
    """Count and dwell sum per category, and their shares of the stage's rows and clock."""
    entries, grid = _category_entries(event_names, click_names)
    per_key = keyed_stats(prepared, entries, ["column_name", "value"], _CAT_TYPES,
                          F.col("elapsed_time_diff"), "bigint", {None: grid}, ["n", "sum"])
    totals = prepared.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_rows"),
                                         F.max("elapsed_time").alias("_clock"))
    joined = per_key.join(totals, list(KEYS))
    return joined.select(*KEYS, "column_name", "value", "n", F.col("sum").alias("dwell_sum"),
                         safe_div("n", "_rows").alias("count_share"),
                         safe_div("sum", "_clock").alias("time_share"))


def level_dwell_stats(prepared: DataFrame, stage_levels=config.STAGE_LEVELS) -> DataFrame:
    """Event count and dwell sum, max, min and mean per level of the stage."""
    entries = []
    grid = {}
    for stage, (lo, hi) in stage_levels.items():
        grid[stage] = [{"level": lv} for lv in range(lo, hi + 1)]
    in_range = None
    for stage, (lo, hi) in stage_levels.items():
        cond = (F.col(STAGE) == stage) & F.col("level").between(lo, hi)
        in_range = cond if in_range is None else in_range | cond
    entries.append((F.coalesce(in_range, F.lit(False)), {"level": F.col("level")}))
    out = keyed_stats(prepared, entries, ["level"], {"level": "int"}, F.col("elapsed_time_diff"), "bigint",
                      grid, ["n", "sum", "max", "min", "mean"])
    return out.select(*KEYS, "level", "n", F.col("sum").alias("dwell_sum"), F.col("max").alias("dwell_max"),
                      F.col("min").alias("dwell_min"), F.col("mean").alias("dwell_mean"))


def movement_stats(prepared: DataFrame, event_names=config.EVENT_NAMES) -> DataFrame:
    """Screen step n, sum, mean, std, max and min per axis and event name."""
    key_types = {"axis": "string", "event_name": "string"}
    grid = [{"axis": a, "event_name": v} for a in ("x", "y") for v in event_names]
    steps = [F.struct(F.lit(axis).alias("axis"), F.col("event_name"), F.col(col).cast("double").alias("m"), F.lit(True).alias("real"))
             for axis, col in (("x", "location_x_diff"), ("y", "location_y_diff"))]
    member_arr = _array_if(F.col("event_name").isin(list(event_names)), *steps)
    placeholders = _placeholder_array({None: grid}, ["axis", "event_name"], "double", key_types)
    exploded = prepared.select(*KEYS, F.explode(F.concat(member_arr, placeholders)).alias("k"))
    m = F.col("k.m")
    out = exploded.groupBy(*KEYS, F.col("k.axis").alias("axis"), F.col("k.event_name").alias("event_name")).agg(
        *_stats(m, ["n", "sum", "mean", "std", "max", "min"]))
    return out


def keyword_group_dwell(prepared: DataFrame, groups: Mapping[str, Sequence[str]] = config.KEYWORD_GROUPS) -> DataFrame:
    """Dwell n, sum, mean, max, min and std over fixed groups of related objects."""
    entries = [(F.coalesce(F.col("fqid").isin(list(members)), F.lit(False)), {"group_name": F.lit(name)})
               for name, members in groups.items()]
    grid = [{"group_name": name} for name in groups]
    out = keyed_stats(prepared, entries, ["group_name"], {"group_name": "string"},
                      F.col("elapsed_time_diff"), "bigint", {None: grid},
                      ["n", "sum", "mean", "max", "min", "std"])
    return out.select(*KEYS, "group_name", "n", "sum", "mean", "max", "min", "std")


def _boxes_by_key(boxes: DataFrame, kind: str) -> dict:
    """Boxes of one kind grouped by key (the box table is a fixed rule table, read once)."""
    rows = boxes.filter(F.col("kind") == kind).select("box_key", "x0", "x1", "y0", "y1").collect()
    by_key: dict[str, list] = {}
    for r in rows:
        by_key.setdefault(r["box_key"], []).append(r)
    return by_key


def click_misses(prepared: DataFrame, boxes: DataFrame, kind: str) -> DataFrame:
    """Clicks on keyed targets that land outside every box of their key.

    ``kind`` is ``object`` (keyed by fqid, any event except navigation
    clicks) or ``person`` (keyed by room, person clicks with an fqid). Box
    edges count as outside; rows with both room coordinates null are not
    misses, a single null coordinate is.
    """
    by_key = _boxes_by_key(boxes, kind)
    x, y = F.col("room_coor_x"), F.col("room_coor_y")
    key_col = F.col("fqid") if kind == "object" else F.col("room_fqid")
    if kind == "object":
        applies = F.col("event_name") != config.NAVIGATE_EVENT
    else:
        applies = (F.col("event_name") == config.PERSON_EVENT) & F.col("fqid").isNotNull()
        # Placeholders from filling nulls are not real objects.
        applies = applies & (F.col("fqid") != "fqid_None")
    missed = F.lit(False)
    for key, key_boxes in sorted(by_key.items()):
        inside = None
        for b in key_boxes:
            cond = (x > b["x0"]) & (x < b["x1"]) & (y > b["y0"]) & (y < b["y1"])
            inside = cond if inside is None else inside | cond
        both_null = x.isNull() & y.isNull()
        miss = (key_col == key) & applies & ~F.coalesce(inside, F.lit(False)) & ~both_null
        missed = missed | F.coalesce(miss, F.lit(False))
    entries = [(missed, {"box_key": key_col})]
    grid = [{"box_key": k} for k in sorted(by_key)]
    out = keyed_stats(prepared, entries, ["box_key"], {"box_key": "string"}, F.lit(1), "int",
                      {None: grid}, ["n"])
    return out.select(*KEYS, "box_key", F.col("n").alias("n_misses"))


def vocabulary_dwell_stats(prepared: DataFrame, vocab: DataFrame) -> DataFrame:
    """Dwell n, sum, mean, min and highest level for every listed value of each stage.

    Events are unpivoted into (column, value) pairs and matched to the fixed
    vocabulary with a null-safe broadcast join and aggregated; the stage's
    full list of entries (a broadcast join on the stage alone) is then
    left-joined to the statistics, so listed values that never occur still
    get a row.
    """
    v = F.broadcast(vocab.select(F.col("stage").alias(STAGE), "column_name", "position",
                                 F.col("value").alias("vocab_value")))
    pairs = prepared.select(*KEYS, "level", "elapsed_time_diff", F.explode(F.array(
        F.struct(F.lit("text").alias("column_name"), F.col("text").alias("v")),
        F.struct(F.lit("fqid").alias("column_name"), F.col("fqid").alias("v")),
        F.struct(F.lit("room_fqid").alias("column_name"), F.col("room_fqid").alias("v")),
    )).alias("p")).select(*KEYS, "level", "elapsed_time_diff", F.col("p.column_name").alias("column_name"),
                          F.col("p.v").alias("v"))
    matched = pairs.join(v, (pairs[STAGE] == v[STAGE]) & (pairs["column_name"] == v["column_name"])
                         & pairs["v"].eqNullSafe(v["vocab_value"])).select(
        pairs[SESSION], pairs[STAGE], pairs["column_name"], v["position"], pairs["level"],
        pairs["elapsed_time_diff"])
    d = F.col("elapsed_time_diff")
    stats = matched.groupBy(*KEYS, "column_name", "position").agg(
        F.count(d).alias("n"), F.sum(d).alias("sum"), F.avg(d).alias("mean"), F.min(d).alias("min"),
        F.max("level").alias("max_level"))
    grid = prepared.filter(_first_row()).select(*KEYS).join(v.select(STAGE, "column_name", "position"), STAGE)
    out = grid.join(stats, [*KEYS, "column_name", "position"], "left")
    return out.select(*KEYS, "column_name", "position", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      "sum", "mean", "min", "max_level")


def milestone_gaps(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Time and index gap between consecutive story beats: min(to) - max(from).

    Markers are matched to events with a broadcast join against the fixed pair
    table, then one aggregation per (session, stage, pair) takes the two ends.
    """
    p = F.broadcast(pairs.select(F.col("stage").alias(STAGE), "position", "from_marker", "to_marker"))
    ends = p.select(STAGE, "position", F.explode(F.array(
        F.struct(F.col("from_marker").alias("marker"), F.lit("from").alias("end")),
        F.struct(F.col("to_marker").alias("marker"), F.lit("to").alias("end")))).alias("e")).select(
        STAGE, "position", F.col("e.marker").alias("marker"), F.col("e.end").alias("end"))
    ev = events.select(SESSION, STAGE, "text_fqid", "elapsed_time", "index")
    hits = ev.join(F.broadcast(ends), (ev[STAGE] == ends[STAGE]) & (ev["text_fqid"] == ends["marker"])).select(
        ev[SESSION], ev[STAGE], ends["position"], ends["end"], ev["elapsed_time"], ev["index"])
    is_from = F.col("end") == "from"
    is_to = F.col("end") == "to"
    gaps = hits.groupBy(SESSION, STAGE, "position").agg(
        (F.min(F.when(is_to, F.col("elapsed_time"))) - F.max(F.when(is_from, F.col("elapsed_time")))).alias("duration"),
        (F.min(F.when(is_to, F.col("index"))) - F.max(F.when(is_from, F.col("index")))).alias("index_gap"))
    grid = events.select(SESSION, STAGE).distinct().join(p.select(STAGE, "position"), STAGE)
    return grid.join(gaps, [SESSION, STAGE, "position"], "left").select(
        SESSION, STAGE, "position", "duration", "index_gap")


def milestone_gap_totals(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sums of the beat gaps per session and stage; null when any term is null."""
    g = milestone_gaps(events, pairs)
    return g.groupBy(*KEYS).agg(
        F.when(F.count_if(F.col("duration").isNull()) == 0, F.sum("duration")).alias("duration_total"),
        F.when(F.count_if(F.col("index_gap").isNull()) == 0, F.sum("index_gap")).alias("index_gap_total"))


#: Dwell values within one range are ranked in one task; a range holds at most this many distinct ones.
RANGE_MILLISECONDS = 1 << 16


def _value_count_ranks(prepared: DataFrame, event_names) -> DataFrame:
    """Dwell counted per distinct value, with running counts over the sorted values.

    The counting is a partial (map-side) aggregation, so a long session is
    reduced to its distinct dwell values before anything is sorted. Those are
    ranked within ranges of values, which then get the counts of the ranges below,
    so that no task sorts all values of a long session.
    """
    group = [*KEYS, "event_name"]
    value = F.col("elapsed_time_diff")
    ev = prepared.filter(F.col("event_name").isin(list(event_names)))
    counts = ev.groupBy(*group, value).agg(F.count(F.lit(1)).alias("c"))
    counts = counts.withColumn("range", F.coalesce(int_div(value, RANGE_MILLISECONDS), F.lit(-(1 << 62))))
    ranges = counts.groupBy(*group, "range").agg(F.sum("c").alias("range_c"))
    below = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "range", F.coalesce(F.sum("range_c").over(below), F.lit(0)).alias("below"),
                           F.sum("range_c").over(Window.partitionBy(*group)).alias("n"))
    run = Window.partitionBy(*group, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(ranges, [*group, "range"]).withColumn("hi", F.col("below") + F.sum("c").over(run))
    return ranked.withColumn("lo", F.col("hi") - F.col("c")).drop("range", "below")


def _quantile_grid(prepared: DataFrame, event_names, probs) -> DataFrame:
    return (prepared.filter(_first_row()).select(*KEYS)
            .select(*KEYS, F.explode(F.array(*[F.lit(v) for v in event_names])).alias("event_name"))
            .select(*KEYS, "event_name", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p")))


def nearest_rank(n, p: Column | float) -> Column:
    """Zero-based rank floor((n-1)p + 0.5), in exact integer arithmetic on p in thousandths."""
    p_milli = F.round(F.lit(p) * 1000).cast("long") if not isinstance(p, Column) else F.round(p * 1000).cast("long")
    return int_div((n - 1) * p_milli + 500, 1000)


def _exact_hits(ranked: DataFrame, probs) -> DataFrame:
    at_p = ranked.select(*KEYS, "event_name", "elapsed_time_diff", "lo", "hi", "n",
                         F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"))
    rank = nearest_rank(F.col("n"), F.col("p"))
    return at_p.filter((F.col("lo") <= rank) & (rank < F.col("hi"))).select(
        *KEYS, "event_name", "p", "n", F.col("elapsed_time_diff").alias("value"))


def nearest_rank_quantiles(prepared: DataFrame, event_names=config.EVENT_NAMES,
                           probs=config.DWELL_QUANTILES) -> DataFrame:
    """Observed dwell at zero-based rank floor((n-1)p + 0.5) per event name, session and stage.

    Running counts over the sorted distinct dwell values locate each rank
    without collecting the rows of a group.
    """
    hits = _exact_hits(_value_count_ranks(prepared, event_names), probs).drop("n")
    return _quantile_grid(prepared, event_names, probs).join(hits, [*KEYS, "event_name", "p"], "left")


def approx_rank_quantiles(prepared: DataFrame, event_names=config.EVENT_NAMES, probs=config.DWELL_QUANTILES) -> DataFrame:
    """Dwell quantiles per event name with a rank error below 1 % of the group size.

    Ranking counts of distinct values in bounded ranges costs about as much as a
    sketch and has no error at any size, so these are the exact quantiles.
    """
    return nearest_rank_quantiles(prepared, event_names, probs)
