"""Null-safe column expressions.

Spark's ``greatest``/``least`` skip nulls and ANSI division raises on zero, so
these helpers pin down the semantics the analytics rely on: a null measure stays
null, division by zero gives null, and rating ladders return null for null input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(col(a), col(b))


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, null for an empty or zero whole."""
    return F.try_divide(col(part) * F.lit(100.0), col(whole))


def clip(x: str | Column, lo=None, hi=None) -> Column:
    """Clamp x to [lo, hi]; a null x, lo or hi gives null."""
    x = col(x)
    out = x
    conds = [x.isNull()]
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
        out = F.greatest(out, lo_c)
        conds.append(lo_c.isNull())
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
        out = F.least(out, hi_c)
        conds.append(hi_c.isNull())
    any_null = conds[0]
    for c in conds[1:]:
        any_null = any_null | c
    return F.when(any_null, F.lit(None).cast("double")).otherwise(out)


def ladder(value: str | Column, steps: Sequence[tuple[str, float, str]], default: str) -> Column:
    """Rate a value: the first (op, threshold, label) step that holds wins.

    ``op`` is one of ``>``, ``>=``, ``<``, ``<=``. A null value gives a null label.
    """
    v = col(value)
    ops = {">": v.__gt__, ">=": v.__ge__, "<": v.__lt__, "<=": v.__le__}
    expr = None
    for op, threshold, label in steps:
        cond = ops[op](F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr)


def state_of(niv: str | Column) -> Column:
    """Three-way system state: short below zero, long above, else balanced."""
    n = col(niv)
    return F.when(n < 0, F.lit("short")).when(n > 0, F.lit("long")).otherwise(F.lit("balanced"))


def direction_of(niv: str | Column) -> Column:
    """Two-way direction: short below zero, long otherwise (zero and null included)."""
    return F.when(col(niv) < 0, F.lit("short")).otherwise(F.lit("long"))


#: A plain decimal number; Java's own parser also takes type suffixes (12d) and hexadecimal text.
DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def num(text: str | Column) -> Column:
    """Read decimal text as a double; any other text gives null."""
    return F.when(col(text).rlike(DECIMAL), col(text).try_cast("double"))
