"""Distributed positions within ordered groups.

``Window.partitionBy(g).orderBy(o)`` with ``row_number`` sorts every group in
a single task, which fails when one group (a kiosk session, a whole cohort)
holds a large share of the rows. :func:`group_positions` computes the same
zero-based positions without that bottleneck. The caller gives bucket
expressions that are monotone in the order (for example the file and a range
of line numbers, or a range of a hash) so that every bucket is small:

1. count rows per (group, bucket) - a partial aggregation;
2. turn the counts into offsets with a running sum over the buckets of a
   group (that table has one row per bucket, not per row);
3. number rows inside each bucket with a window over (group, bucket), whose
   partitions are bounded by the bucket size, and add the offset.

Everything is derived from the data, so the result does not depend on how
the input is partitioned, and a retried task recomputes the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    buckets: Sequence[Column], out_col: str = "position") -> DataFrame:
    """Add ``out_col``: zero-based position of each row within its group in ``order_cols`` order.

    ``buckets`` must be non-decreasing along the order within a group; ties
    in ``order_cols`` should only occur between identical rows.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    names = [f"_bucket{i}" for i in range(len(buckets))]
    b = df.withColumns(dict(zip(names, buckets)))
    counts = b.groupBy(*group_cols, *names).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy(*names)
    offsets = counts.withColumn("_offset", F.sum("_cnt").over(w) - F.col("_cnt")).drop("_cnt")
    joined = b.join(offsets, [*group_cols, *names])
    local = F.row_number().over(Window.partitionBy(*group_cols, *names).orderBy(*order_cols)) - 1
    return joined.withColumn(out_col, (F.col("_offset") + local).cast("long")).drop("_offset", *names)
