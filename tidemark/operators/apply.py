"""Applying a deduplicated change log: last write wins, deletes are sticky and soft.

The highest sequence number of a key gives all of its attributes, NULLs included, whatever
the order of arrival or the source clock. A key with any delete event is deleted for good,
and ``deleted_at`` is the earliest delete time, which need not be that of the first delete.
An update after a delete still overwrites the attributes; only the flag is sticky.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import is_op
from tidemark.schemas import DELETE_OP


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], seq: str = "tx_seq") -> DataFrame:
    """The whole row with the highest sequence number of each key (NULL is one key).

    ``max_by`` aggregates on the map side, so a key rewritten all day costs one partial
    row per task before the shuffle instead of all of its rows.
    """
    ks = _keys(keys)
    rest = [c for c in df.columns if c not in ks]
    picked = df.groupBy(*ks).agg(F.max_by(F.struct(*rest), F.col(seq)).alias("_last"))
    return picked.select(*[F.col(c) if c in ks else F.col(f"_last.{c}").alias(c) for c in df.columns])


def delete_flags(
    df: DataFrame,
    keys: str | Sequence[str],
    op: str = "op",
    ts: str = "changed_at",
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """One row per key: ``is_deleted`` (any delete) and ``deleted_at`` (earliest delete time)."""
    deleting = is_op(op, delete_op)
    return df.groupBy(*_keys(keys)).agg(
        F.bool_or(deleting).alias("is_deleted"),
        F.min(F.when(deleting, F.col(ts))).alias("deleted_at"),
    )


def sticky_delete(
    df: DataFrame,
    keys: str | Sequence[str],
    op: str = "op",
    ts: str = "changed_at",
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """Every row with its key's ``is_deleted`` and ``deleted_at``.

    The flags are aggregated per key and joined back rather than computed over a window
    partitioned by key: a key holding a large share of the rows then costs one row in the
    aggregate, and adaptive execution splits its partition in the join.
    """
    ks = _keys(keys)
    flags = delete_flags(df, ks, op, ts, delete_op)
    flags = flags.select(*[F.col(k).alias(f"_key_{k}") for k in ks], "is_deleted", "deleted_at")
    joined = df.join(flags, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in ks], "left")
    return joined.select(*df.columns, "is_deleted", "deleted_at")


def apply_cdc(
    df: DataFrame,
    keys: str | Sequence[str],
    seq: str = "tx_seq",
    op: str = "op",
    ts: str = "changed_at",
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """One row per key: the latest event's columns plus ``is_deleted`` and ``deleted_at``.

    There is no state machine: an update or delete without an insert creates the key, and
    an insert after a delete leaves it deleted. All three aggregates share one shuffle.
    """
    ks = _keys(keys)
    rest = [c for c in df.columns if c not in ks]
    deleting = is_op(op, delete_op)
    applied = df.groupBy(*ks).agg(
        F.max_by(F.struct(*rest), F.col(seq)).alias("_last"),
        F.bool_or(deleting).alias("is_deleted"),
        F.min(F.when(deleting, F.col(ts))).alias("deleted_at"),
    )
    return applied.select(
        *[F.col(c) if c in ks else F.col(f"_last.{c}").alias(c) for c in df.columns],
        "is_deleted",
        "deleted_at",
    )


def state_as_of_sequence(
    df: DataFrame,
    cutoff: int,
    keys: str | Sequence[str],
    seq: str = "tx_seq",
    op: str = "op",
    ts: str = "changed_at",
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """``apply_cdc`` over the events at or below one sequence number."""
    return apply_cdc(df.where(F.col(seq) <= F.lit(cutoff)), keys, seq, op, ts, delete_op)
