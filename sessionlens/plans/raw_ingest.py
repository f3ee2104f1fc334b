"""Raw-log jobs: decoding, cleaning, labelling, per-batch writes and restarts.

The job functions read ``raw_logs`` and the rule tables from ``data_dir``.
The writing jobs (:func:`convert_and_write`, :func:`restart`) put their
output under a folder of the shared work root unless one is given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import config
from sessionlens.functions.times import parse_client_time
from sessionlens.operators import cohorts as co
from sessionlens.operators import labels as lb
from sessionlens.operators import raw as rw
from sessionlens.runtime import apply_session_conf, new_work_dir
from sessionlens.sources.files import scan_raw_logs
from sessionlens.sources.tables import read_events, read_labels, read_raw_logs, read_rules


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return read_raw_logs(spark, data_dir)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload fields of the decodable lines, for jobs that read them more than once."""
    return rw.decoded_events(rw.decoded_once(rw.decode_raw(_raw(spark, data_dir))))


def harmonize_raw_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both file layouts in one shape: client time text and payload text."""
    return rw.harmonize_layouts(_raw(spark, data_dir))


def small_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with at least five lines."""
    return rw.large_files(rw.harmonize_layouts(_raw(spark, data_dir)))


def payload_dialect_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.payload_dialect(rw.harmonize_layouts(_raw(spark, data_dir)))


def decode_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload fields of every decodable line of files with at least five lines."""
    return rw.decoded_events(rw.decode_raw(_raw(spark, data_dir)), keep=())


def quarantined_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of files with at least five lines whose payload does not decode."""
    return rw.quarantine(rw.decode_raw(_raw(spark, data_dir)))


def parse_client_times(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = rw.harmonize_layouts(_raw(spark, data_dir))
    return lines.select("file_path", "seq", parse_client_time(F.col("client_time_text")).alias("event_ts"))


def exclude_unwanted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.exclude_and_number(_decoded(spark, data_dir)).select("file_path", "seq", "session_id", "index")


def session_clock_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = rw.exclude_and_number(_decoded(spark, data_dir))
    return rw.clean_session_lines(numbered, "clock").select("file_path", "seq", "session_id", "elapsed_time")


def trim_closing_dialogue(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = rw.exclude_and_number(_decoded(spark, data_dir))
    return rw.clean_session_lines(numbered, "trimmed").select("file_path", "seq", "session_id")


def rebase_on_start_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = rw.exclude_and_number(_decoded(spark, data_dir))
    return rw.clean_session_lines(numbered, "rebased").select("file_path", "seq", "session_id", "index")


def conform_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = rw.exclude_and_number(_decoded(spark, data_dir))
    return rw.conform_events(rw.clean_session_lines(numbered, "rebased"))


def derive_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz outcomes per raw session and target from pass and fail markers."""
    return lb.derive_outcomes(_decoded(spark, data_dir), read_rules(spark, data_dir, "outcome_rules"))


def converted(spark: SparkSession, data_dir: str, min_lines: int | None = config.MIN_FILE_LINES,
              persist_dir: str | None = None, lines: DataFrame | None = None):
    """(clean events, outcomes, quarantine, decoded) of the raw logs, or of other ``lines`` in their shape."""
    return rw.convert(_raw(spark, data_dir) if lines is None else lines, read_rules(spark, data_dir, "outcome_rules"),
                      read_rules(spark, data_dir, "text_repairs"), min_lines, persist_dir)


EVENT_OUTPUT = "events"
LABEL_OUTPUT = "labels"
QUARANTINE_OUTPUT = "quarantine"
DONE_OUTPUT = "_batches"
COMPACTED_BATCHES = "_compacted_batches"
COMPACT_OUTPUT = "compacted"


def _label_batches(outcomes: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each session's labels go to the batch of its first line, so compacting gives each label once."""
    first = decoded.groupBy("session_id").agg(F.min(F.struct("file_path", "batch_id")).getField("batch_id")
                                              .alias("batch_id"))
    return outcomes.join(first, "session_id")


def done_batches(spark: SparkSession, out_dir: str, record: str = DONE_OUTPUT) -> set[str]:
    """Batches recorded as finished under ``out_dir`` (a small table of batch ids)."""
    from pyspark.errors import AnalysisException
    try:
        rows = spark.read.parquet(f"{out_dir}/{record}").select("batch_id").distinct().collect()
    except AnalysisException:
        return set()
    return {r["batch_id"] for r in rows}


def record_batches(pending: DataFrame, out_dir: str) -> None:
    """Add batches to those recorded as finished."""
    pending.select("batch_id").write.mode("append").parquet(f"{out_dir}/{DONE_OUTPUT}")


def pending_batches(lines: DataFrame, done: Iterable[str], min_lines: int = config.MIN_FILE_LINES) -> DataFrame:
    """Batches not yet done that hold at least one large enough file, with file and line counts."""
    big = rw.large_files(lines, min_lines)
    done = list(done)
    if done:
        big = big.filter(~F.col("batch_id").isin(done))
    return big.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").cast("long").alias("n_lines"))


def write_batches(spark: SparkSession, data_dir: str, out_dir: str, done: Iterable[str] = (),
                  lines: DataFrame | None = None) -> DataFrame:
    """Write events, labels and quarantine of the batches not in ``done``, then record them.

    Sessions are cleaned over all their lines (finished batches included), so
    a restarted run writes exactly what an uninterrupted one would have. Only
    partitions of pending batches are written (dynamic partition overwrite),
    so finished batches are never touched; the batch record is appended only
    after the data of those batches is committed. All batches are compacted at the
    end, which is recorded too: a run stopped before that is made up for by the next
    one. Otherwise nothing is written without a pending batch. ``lines`` take
    the place of the raw_logs table if given.
    """
    lines = _raw(spark, data_dir) if lines is None else lines
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    done = sorted(set(done))
    pending = pending_batches(rw.harmonize_layouts(lines), done)
    if pending.isEmpty():
        if done_batches(spark, out_dir) != done_batches(spark, out_dir, COMPACTED_BATCHES):
            compact(spark, out_dir)
        return pending
    events, outcomes, quarantined, decoded = converted(spark, data_dir, persist_dir=f"{out_dir}/_work", lines=lines)
    pend_ids = pending.select("batch_id")
    labels = _label_batches(outcomes, decoded)
    file_batches = rw.large_files(rw.harmonize_layouts(lines)).select("file_path", "batch_id")
    q_batches = quarantined.join(file_batches, "file_path")
    for df, name in ((events, EVENT_OUTPUT), (labels, LABEL_OUTPUT), (q_batches, QUARANTINE_OUTPUT)):
        (df.join(pend_ids, "batch_id", "left_semi")
         .write.mode("overwrite").partitionBy("batch_id").parquet(f"{out_dir}/{name}"))
    record_batches(pending, out_dir)
    compact(spark, out_dir)
    return pending


def compact(spark: SparkSession, out_dir: str, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Concatenate all batch outputs into one event table and one label table (duplicates kept)."""
    result = []
    for name in (EVENT_OUTPUT, LABEL_OUTPUT):
        df = spark.read.parquet(f"{out_dir}/{name}")
        if partitions:
            df = df.repartition(partitions)
        df.write.mode("overwrite").parquet(f"{out_dir}/{COMPACT_OUTPUT}/{name}")
        result.append(spark.read.parquet(f"{out_dir}/{COMPACT_OUTPUT}/{name}"))
    spark.read.parquet(f"{out_dir}/{DONE_OUTPUT}").write.mode("overwrite").parquet(f"{out_dir}/{COMPACTED_BATCHES}")
    return result[0], result[1]


EVENT_COLUMNS = ("session_id", "index", "elapsed_time", "event_name", "name", "level", "page", "room_coor_x",
                 "room_coor_y", "screen_coor_x", "screen_coor_y", "hover_duration", "text", "fqid", "room_fqid",
                 "text_fqid", "fullscreen", "hq", "music", "level_group")


def raw_log_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole raw-log job: decode, label, clean, write per batch, compact; returns the clean events."""
    out_dir = out_dir or new_work_dir(spark, "raw_log_conversion")
    write_batches(spark, data_dir, out_dir, done_batches(spark, out_dir))
    return spark.read.parquet(f"{out_dir}/{COMPACT_OUTPUT}/{EVENT_OUTPUT}").select(*EVENT_COLUMNS)


def import_raw_files(spark: SparkSession, files: str, rules_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean events from the servers' tab-separated log files; labels and quarantine are written beside them.

    ``files`` is a pattern such as ``<root>/*/*.tsv``; each file's folder names its
    batch. The rule tables come from ``rules_dir``. Batches that ``out_dir`` lists as
    finished are not written again.
    """
    apply_session_conf(spark)
    out_dir = out_dir or new_work_dir(spark, "raw_file_import")
    lines = scan_raw_logs(spark, files, f"{out_dir}/_work")
    write_batches(spark, rules_dir, out_dir, done_batches(spark, out_dir), lines)
    return spark.read.parquet(f"{out_dir}/{COMPACT_OUTPUT}/{EVENT_OUTPUT}").select(*EVENT_COLUMNS)


def raw_log_restart(spark: SparkSession, data_dir: str, done: Iterable[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Process only batches whose output is not yet written; one row per newly written batch.

    ``done`` defaults to the batches recorded under ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "raw_log_restart")
    done = done_batches(spark, out_dir) if done is None else set(done)
    return write_batches(spark, data_dir, out_dir, done)


def merged_training_data(spark: SparkSession, data_dir: str, full_only: bool = False):
    """Primary events and labels merged with the extra cohort converted from raw logs."""
    primary_events = read_events(spark, data_dir)
    primary_labels = lb.parse_label_keys(read_labels(spark, data_dir)).filter(F.col("session_id").isNotNull())
    events, outcomes, _, _ = converted(spark, data_dir)
    extra_events = events.select(*EVENT_COLUMNS)
    extra_labels = lb.outcome_long_labels(outcomes)
    return co.merge_cohorts(primary_events, primary_labels, extra_events, extra_labels, full_only)


def merge_extra_cohort(spark: SparkSession, data_dir: str, full_only: bool = False) -> DataFrame:
    """One row per merged session with its cohort, event rows and non-null labels."""
    events, labels = merged_training_data(spark, data_dir, full_only)
    return co.cohort_summary(events, labels)


def session_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = merged_training_data(spark, data_dir, False)
    return co.session_cohorts(events, read_events(spark, data_dir))
