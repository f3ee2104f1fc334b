"""Raw log lines to clean events and derived labels.

The chain is: harmonize the two file layouts, skip small files, decode the
payload (quarantining lines that do not decode), drop ignored events and
number the survivors per session, rebuild each session's clock, trim closing
dialogue after an act's checkpoint, rebase numbering on the start marker,
and conform to the 20-column event schema.

Sessions are cleaned over all of their lines in the run, whichever files or
batches hold them. Per-session facts (earliest clock, act checkpoints, first
start marker) come from one ``groupBy(session_id)`` with map-side partial
aggregation and are joined back (AQE splits a skewed session on the join);
numbering uses :func:`sessionlens.operators.ordering.group_positions`, which
splits a very long session over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.functions import payload as pl
from sessionlens.functions.columns import int_div, null_safe_eq, null_safe_isin, stage_by_upper_bound
from sessionlens.functions.times import parse_client_time
from sessionlens.operators.ordering import group_positions
from sessionlens.runtime import written

LINE_KEY = ("file_path", "seq")
LINES_PER_BUCKET = 100_000


def harmonize_layouts(raw: DataFrame) -> DataFrame:
    """One shape for both layouts: a single client time text and a single payload text."""
    return raw.select(
        "batch_id", "file_path", "seq", "session_id",
        F.coalesce(F.col("timestamp"), F.col("client_time")).alias("client_time_text"),
        F.coalesce(F.col("event_data"), F.col("event_data_complex")).alias("payload"))


def file_sizes(lines: DataFrame) -> DataFrame:
    """Line count of every file (repeated lines included)."""
    return lines.groupBy("file_path").agg(F.first("batch_id").alias("batch_id"),
                                          F.count(F.lit(1)).alias("n_lines"))


def large_files(lines: DataFrame, min_lines: int = config.MIN_FILE_LINES) -> DataFrame:
    """Files with at least ``min_lines`` lines."""
    return file_sizes(lines).filter(F.col("n_lines") >= min_lines).select("file_path", "batch_id", "n_lines")


def skip_small_files(lines: DataFrame, min_lines: int = config.MIN_FILE_LINES) -> DataFrame:
    """Only the lines of files with at least ``min_lines`` lines."""
    large = written(large_files(lines, min_lines).select("file_path"), "large_files")
    return lines.join(large, "file_path", "left_semi")


def payload_dialect(lines: DataFrame, probe: str = config.JSON_PROBE,
                    cutoff: float = config.JSON_SHARE_CUTOFF) -> DataFrame:
    """Per file: share of lines containing the double-quoted key, and the dialect it implies."""
    has = F.coalesce(F.col("payload").contains(probe), F.lit(False)).cast("int")
    shares = lines.groupBy("file_path").agg(F.avg(has).cast("double").alias("json_share"))
    return shares.withColumn("dialect", F.when(F.col("json_share") < cutoff, F.lit("python")).otherwise(F.lit("json")))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Lines with their decoded payload struct ``_d`` and an ``ok`` flag.

    The decoded struct is produced by a one-element ``inline`` generator, so
    the parse runs once per line: the optimizer would otherwise copy the
    parsing expression into every filter and projection that reads it.
    """
    d = pl.decode_payload(F.col("payload"))
    one = F.array(F.struct(d.alias("_d")))
    decoded = lines.select("*", F.inline(one))
    return decoded.withColumn("ok", F.col("_d").isNotNull())


def decoded_once(checked: DataFrame, path: str | None = None) -> DataFrame:
    """Checked lines, written once and read back, so that the steps which follow don't each decode them again.

    The payload's text is kept only where it did not decode.
    """
    slim = checked.withColumn("payload", F.when(~F.col("ok"), F.col("payload")))
    if path is None:
        return written(slim, "decoded_lines")
    slim.write.mode("overwrite").parquet(path)
    return checked.sparkSession.read.parquet(path)


def decoded_events(checked: DataFrame, keep=("batch_id", "client_time_text")) -> DataFrame:
    """Typed event fields of decodable lines."""
    extra = [c for c in keep if c in checked.columns]
    return checked.filter(F.col("ok")).select("file_path", "seq", "session_id", *extra,
                                              *pl.payload_fields(F.col("_d")))


def quarantine(checked: DataFrame) -> DataFrame:
    """Lines whose payload is null, cut off or otherwise not a complete object."""
    return checked.filter(~F.col("ok")).select("file_path", "seq", "session_id", "payload")


def exclusion_mask(deny=None) -> F.Column:
    """True for lines the analysis ignores (null never matches)."""
    deny = deny or config.RAW_DENY
    drop = None
    for column, values in deny.items():
        cond = null_safe_isin(column, values)
        drop = cond if drop is None else drop | cond
    notebook = (null_safe_eq("subtype", config.RAW_NOTEBOOK_SUBTYPE)
                & null_safe_isin("room_fqid", config.RAW_NOTEBOOK_DENY_ROOMS))
    return drop | notebook


def exclude_and_number(decoded: DataFrame) -> DataFrame:
    """Drop ignored lines, number survivors per session by (file_path, seq), then drop
    non-checkpoint lines of the act-two end object, leaving gaps in the numbers."""
    kept = decoded.filter(~exclusion_mask())
    # Buckets of at most LINES_PER_BUCKET consecutive lines of one file keep every
    # numbering window small, however long a session is.
    buckets = [F.col("file_path"), F.floor(F.col("seq") / LINES_PER_BUCKET)]
    numbered = group_positions(kept, ["session_id"], list(LINE_KEY), buckets, "index")
    late_drop = (null_safe_eq("fqid", config.RAW_DROP_UNLESS_CHECKPOINT_FQID)
                 & ~null_safe_eq("type", config.CHECKPOINT_TYPE))
    return numbered.filter(~late_drop)


def _checkpoint(k_fqid: str) -> F.Column:
    is_cp = null_safe_eq("type", config.CHECKPOINT_TYPE) & null_safe_eq("fqid", k_fqid)
    return F.min(F.when(is_cp, F.struct(F.col("index"), F.col("_us")))).getField("_us")


def session_facts(numbered: DataFrame) -> DataFrame:
    """Earliest clock, act checkpoint clocks and first start-marker number per session."""
    aggs = [F.min("_us").alias("_min_us"),
            F.min(F.when(null_safe_eq("text_fqid", config.START_MARKER), F.col("index"))).alias("_start")]
    for k, (cp_fqid, _) in enumerate(config.CLOSING_DIALOGUE_RULES, start=1):
        aggs.append(_checkpoint(cp_fqid).alias(f"_cp{k}"))
    return numbered.groupBy("session_id").agg(*aggs)


def with_clock(numbered: DataFrame) -> DataFrame:
    """Add ``_us`` (microseconds of the parsed client time) to numbered lines."""
    return numbered.withColumn("_us", F.unix_micros(parse_client_time(F.col("client_time_text"))))


def clean_session_lines(numbered: DataFrame, stage: str = "rebased") -> DataFrame:
    """Clock rebuild, closing-dialogue trim and start-marker rebase in one pass.

    ``stage`` selects how far to go: ``clock`` (elapsed_time added), ``trimmed``
    (closing dialogue removed) or ``rebased`` (numbers shifted, sessions
    without the start marker removed).
    """
    timed = with_clock(numbered)
    facts = written(session_facts(timed), "session_facts")
    joined = timed.join(facts, "session_id")
    out = joined.withColumn("elapsed_time", int_div(F.col("_us") - F.col("_min_us"), 1000))
    if stage == "clock":
        return out.drop("_min_us", "_start", "_cp1", "_cp2", "_cp3")
    for k, (_, dialogue) in enumerate(config.CLOSING_DIALOGUE_RULES, start=1):
        late = null_safe_eq("text_fqid", dialogue) & F.coalesce(F.col("_us") > F.col(f"_cp{k}"), F.lit(False))
        out = out.filter(~late)
    if stage == "trimmed":
        return out.drop("_min_us", "_start", "_cp1", "_cp2", "_cp3")
    out = out.filter(F.col("_start").isNotNull()).withColumn("index", F.col("index") - F.col("_start"))
    return out.drop("_min_us", "_start", "_cp1", "_cp2", "_cp3")


def conform_events(rebased: DataFrame, carry=()) -> DataFrame:
    """The 20-column event schema used by training, plus any ``carry`` columns."""
    is_checkpoint = null_safe_eq("type", config.CHECKPOINT_TYPE)
    event_name = F.when(is_checkpoint, F.lit(config.CHECKPOINT_TYPE)).otherwise(
        F.concat(F.col("subtype"), F.lit("_"), F.col("type")))
    return rebased.select(
        F.col("session_id").cast("bigint"), F.col("index").cast("bigint"), F.col("elapsed_time").cast("bigint"),
        event_name.alias("event_name"), "name", F.col("level").cast("int"),
        F.col("page").cast("float").alias("page"),
        F.col("room_x").alias("room_coor_x"), F.col("room_y").alias("room_coor_y"),
        F.col("screen_x").alias("screen_coor_x"), F.col("screen_y").alias("screen_coor_y"),
        (F.col("end_time") - F.col("start_time")).cast("double").alias("hover_duration"),
        F.when(F.col("text") == config.TEXT_NULL_SENTINEL, F.lit(None)).otherwise(F.col("text")).alias("text"),
        F.when(F.col("fqid") == config.FQID_NULL_SENTINEL, F.lit(None)).otherwise(F.col("fqid")).alias("fqid"),
        "room_fqid", "text_fqid",
        F.col("fullscreen").cast("int"), F.col("hq").cast("int"), F.col("music").cast("int"),
        stage_by_upper_bound("level").alias("level_group"),
        *carry,
    )


def decode_raw(raw: DataFrame, min_lines: int | None = config.MIN_FILE_LINES) -> DataFrame:
    """Harmonized lines of large enough files (or all lines when ``min_lines`` is None), decoded."""
    lines = harmonize_layouts(raw)
    if min_lines is not None:
        lines = skip_small_files(lines, min_lines)
    return decode_lines(lines)


def convert(raw: DataFrame, rules: DataFrame, repairs: DataFrame,
            min_lines: int | None = config.MIN_FILE_LINES, persist_dir: str | None = None):
    """Raw lines to (clean events, derived outcomes, quarantine, decoded lines).

    Clean events carry their line's ``batch_id``, ``file_path`` and ``seq``
    so they can be written per batch; text is repaired from the fixed repair
    table. The decoded lines are written once, under ``persist_dir`` if given,
    and read back, so labels, cleaning and quarantine do not each decode again
    and a failed later step restarts from the written table.
    """
    from sessionlens.operators.events import repair_text
    from sessionlens.operators.labels import derive_outcomes

    checked = decoded_once(decode_raw(raw, min_lines), f"{persist_dir}/decoded_lines" if persist_dir else None)
    decoded = decoded_events(checked)
    rebased = clean_session_lines(exclude_and_number(decoded))
    events = conform_events(rebased, carry=("batch_id", "file_path", "seq"))
    events = repair_text(events, repairs).drop("repaired")
    outcomes = derive_outcomes(decoded, rules)
    return events, outcomes, quarantine(checked), decoded
