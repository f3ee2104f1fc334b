"""Column-by-column agreement of two versions of the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_agreement(official: DataFrame, converted: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per column: pairs of rows with equal ``keys``, pairs with equal values, and the rows of either side without a partner.

    A row may be in several pairs. Null equals only null. One join and one
    aggregation serve all columns; every column gets a row, also without any input.
    """
    left = official.select(*keys, F.struct(*columns).alias("_official"))
    right = converted.select(*keys, F.struct(*columns).alias("_converted"))
    a, b = F.col("_official"), F.col("_converted")
    paired = a.isNotNull() & b.isNotNull()
    equal = [F.count_if(paired & a[c].eqNullSafe(b[c])).alias(f"_equal_{i}") for i, c in enumerate(columns)]
    totals = left.join(right, list(keys), "full").agg(
        F.count_if(paired).alias("n_pairs"), F.count_if(b.isNull()).alias("n_official_only"),
        F.count_if(a.isNull()).alias("n_converted_only"), *equal)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_equal_{i}").alias("n_equal")) for i, c in enumerate(columns)]))
    return totals.select(rows.alias("_row"), "n_pairs", "n_official_only", "n_converted_only").select(
        "_row.column_name", "n_pairs", "_row.n_equal", "n_official_only", "n_converted_only")
