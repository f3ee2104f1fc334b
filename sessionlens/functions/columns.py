"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens import config


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_of_level(level, stage_levels: Mapping[str, tuple[int, int]] = config.STAGE_LEVELS) -> Column:
    """Stage name of a level; null for a level outside every stage."""
    level = col_or_name(level)
    expr = None
    for stage, (lo, hi) in stage_levels.items():
        cond = (level >= lo) & (level <= hi)
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr


def stage_by_upper_bound(level) -> Column:
    """Stage by upper bound only (level <= 4, <= 12, <= 22); null above 22."""
    level = col_or_name(level)
    return (F.when(level <= 4, F.lit("0-4"))
            .when(level <= 12, F.lit("5-12"))
            .when(level <= 22, F.lit("13-22")))


def safe_div(num, den) -> Column:
    """Division that gives null for a zero or null divisor instead of inf, NaN or an error."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den).cast("double"))


def null_safe_isin(c, values: Iterable) -> Column:
    """True when the value is listed; a null value is never listed (gives false, not null)."""
    return F.coalesce(col_or_name(c).isin(list(values)), F.lit(False))


def null_safe_eq(c, value) -> Column:
    return F.coalesce(col_or_name(c) == F.lit(value), F.lit(False))


def clip(c, lo, hi) -> Column:
    return F.least(F.greatest(col_or_name(c), F.lit(lo)), F.lit(hi))


def fill_placeholder(column: str) -> Column:
    """Null becomes the text ``<column>_None``."""
    return F.coalesce(F.col(column), F.lit(f"{column}_None"))


def id_digit_pair(session_id, pair: int) -> Column:
    """Integer formed by digits 2*pair-1 and 2*pair of the id in decimal; null past the end."""
    text = F.abs(col_or_name(session_id)).cast("string")
    start = 2 * pair - 1
    part = F.substring(text, start, 2)
    return F.when(F.length(text) >= start, part.try_cast("int"))


def macro_f1(tp, fp, fn, tn) -> Column:
    """Mean F1 over the classes 1 and 0 that occur among labels or predictions.

    Class 1 occurs when tp + fp + fn > 0, class 0 when tn + fp + fn > 0.
    """
    tp, fp, fn, tn = (col_or_name(x).cast("double") for x in (tp, fp, fn, tn))
    f1_pos = F.try_divide(2 * tp, 2 * tp + fp + fn)
    f1_neg = F.try_divide(2 * tn, 2 * tn + fp + fn)
    has_pos = (tp + fp + fn) > 0
    has_neg = (tn + fp + fn) > 0
    total = F.when(has_pos, f1_pos).otherwise(0.0) + F.when(has_neg, f1_neg).otherwise(0.0)
    n_classes = has_pos.cast("int") + has_neg.cast("int")
    return F.coalesce(F.try_divide(total, n_classes.cast("double")), F.lit(0.0))


def int_div(c, k: int) -> Column:
    """Floor division of an integer column by a positive constant, exact for any long."""
    c = col_or_name(c)
    return ((c - F.pmod(c, F.lit(k))) / F.lit(k)).cast("long")
