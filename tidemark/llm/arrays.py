"""Helpers for array columns of any length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are added up together.
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def sums_of_few(values: Column) -> Column:
    start = F.array().cast("array<long>")
    return F.aggregate(values, start, lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)))


def sums_in_blocks(values: Column, add: Callable[[Column], Column]) -> Column:
    """Running sums within blocks, raised by what ``add`` makes of the blocks' totals."""

    def raised(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0)))
        before = F.zip_with(add(totals), totals, lambda end, total: end - total)
        return F.flatten(F.zip_with(blocks, before, lambda block, start: F.transform(block, lambda x: x + start)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return bound(F.transform(starts, lambda at: sums_of_few(F.slice(values, at, BLOCK))), raised)


def running_sums(values: Column) -> Column:
    """For an array of long, the sum of each element and all before it.

    An array that grows by one element is copied each time, so sums are made within blocks, then
    over the blocks, and over blocks of these.
    """
    return bound(values, lambda v: sums_in_blocks(v, lambda totals: sums_in_blocks(totals, sums_of_few)))
