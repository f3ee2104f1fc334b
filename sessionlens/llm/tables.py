"""Reading tables, writing intermediate ones, and cutting Arrow batches to a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionlens.runtime import apply_session_conf, new_work_dir


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_session_conf(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, written to the shared work folder and read back.

    Whatever reads it later starts from files that outlive any executor.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def result_schema(rows: DataFrame, results: str) -> StructType:
    """The ``id`` column of ``rows``, of whatever type, followed by ``results``."""
    return StructType([rows.schema["id"], *StructType.fromDDL(results)])


def bounded(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``column``; a longer value gets a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 16384) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that never part rows of one key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        rows -= cut
    if held:
        yield pa.Table.from_batches(held)
