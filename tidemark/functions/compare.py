"""Null-safe comparisons over several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL equal to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & a.eqNullSafe(b)
    return cond


def any_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    return ~all_equal(left, right)


def is_op(op_col: str | Column, value: str) -> Column:
    """Exact, case-sensitive op test that is false (not NULL) for a NULL op."""
    col = F.col(op_col) if isinstance(op_col, str) else op_col
    return F.coalesce(col == F.lit(value), F.lit(False))
