"""Keyed upsert: replace matching rows, insert new ones, keep the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame | None, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``source``, plus every ``source`` row.

    Keys match NULL-safely, so a NULL key is one key. Rows of the target that the source
    lacks stay, as in any keyed merge; rebuild the table to drop them.
    """
    if target is None:
        return source
    ks = [keys] if isinstance(keys, str) else list(keys)
    incoming = source.select(*[F.col(k).alias(f"_src_{k}") for k in ks]).distinct()
    cond = None
    for k in ks:
        c = target[k].eqNullSafe(incoming[f"_src_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(incoming, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))
