"""Splitting buckets of candidates, so that no task gets a whole hot bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def cells(rows: DataFrame, bucket: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with a ``cell``, such that any two rows of one bucket share at least one cell.

    A bucket of up to ``block_rows`` rows is one cell. A larger one is dealt into
    blocks by a hash of ``member``, and each pair of blocks is a cell; a row's
    ``side`` in a cell is 0 or 1 for the pair's two blocks and null if the cell
    holds one block alone, so that a pair of rows is new where their sides differ
    or are null. Buckets of a single row are left out: it has nothing to be
    compared with.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    blocks = F.ceil(F.col("bucket_rows") / block_rows)
    dealt = rows.join(sizes, bucket).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(member, F.lit("block")), F.col("blocks")))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(bucket, F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") != F.col("other"), (F.col("block") > F.col("other")).cast("int"))
    return paired.select(*rows.columns, cell.alias("cell"), side.alias("side"))


def by_cell(rows: DataFrame) -> DataFrame:
    """Rows of each cell next to each other in one partition."""
    return rows.repartition("cell").sortWithinPartitions("cell")
