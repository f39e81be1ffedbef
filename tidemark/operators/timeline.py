"""Per-key event histories: timelines, changes after a delete, no-op updates, moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import all_equal, is_op
from tidemark.operators.sequence import join_per_key, rank_and_previous
from tidemark.schemas import DELETE_OP
from tidemark.session import broadcast_if_small


def first_delete_seq(events: DataFrame, key: str, seq: str, op: str, delete_op: str = DELETE_OP) -> DataFrame:
    """Per key, the least sequence number among its delete events (keys without one omitted)."""
    return (
        events.where(is_op(op, delete_op) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(seq).alias("first_delete_tx_seq"))
    )


def events_after_delete(
    events: DataFrame, key: str = "order_id", seq: str = "tx_seq", op: str = "op",
    cols: Sequence[str] = ("status", "amount"), delete_op: str = DELETE_OP,
) -> DataFrame:
    """Non-delete events above their key's first delete: changes that do not resurrect it."""
    firsts = first_delete_seq(events, key, seq, op, delete_op)
    others = events.where(F.col(key).isNotNull() & ~is_op(op, delete_op)).select(key, seq, op, *cols)
    return join_per_key(others, firsts, key, seq).where(F.col(seq) > F.col("first_delete_tx_seq")).select(
        key, seq, op, *cols, "first_delete_tx_seq"
    )


def change_timeline(
    events: DataFrame, current: DataFrame, key: str = "order_id", seq: str = "tx_seq", op: str = "op",
    cols: Sequence[str] = ("status", "amount", "changed_at", "source_file"),
    current_cols: Sequence[str] = ("status", "is_deleted"), delete_op: str = DELETE_OP,
) -> DataFrame:
    """Each key's events in order beside its current row.

    ``seq_in_order`` is the event's rank within its key; ``after_delete`` marks non-delete
    events above the key's first delete.
    """
    evs = events.where(F.col(key).isNotNull()).select(key, seq, op, *cols)
    firsts = first_delete_seq(events, key, seq, op, delete_op)
    cur = current.select(key, *[F.col(c).alias(f"current_{c}") for c in current_cols])
    joined = rank_and_previous(evs, key, seq, per_key=[firsts, cur])
    after = F.coalesce(~is_op(op, delete_op) & (F.col(seq) > F.col("first_delete_tx_seq")), F.lit(False))
    return joined.select(
        key, seq, F.col("seq_in_key").alias("seq_in_order"), op, *cols,
        after.alias("after_delete"), *[f"current_{c}" for c in current_cols],
    )


def noop_updates(
    events: DataFrame, key: str = "order_id", seq: str = "tx_seq", op: str = "op",
    compared: Sequence[str] = ("customer_id", "status", "amount"),
) -> DataFrame:
    """Updates whose compared values equal the key's previous event (NULL equal to NULL)."""
    evs = events.where(F.col(key).isNotNull()).select(key, seq, op, *compared)
    ranked = rank_and_previous(evs, key, seq, carry=list(compared))
    same = all_equal([F.col(c) for c in compared], [F.col(f"prev_{c}") for c in compared])
    return ranked.where(is_op(op, "U") & F.col(f"prev_{seq}").isNotNull() & same).select(
        key, seq, F.col(f"prev_{seq}").alias("previous_tx_seq")
    )


def keys_with_moves(
    events: DataFrame, key: str = "order_id", seq: str = "tx_seq", attr: str = "customer_id"
) -> DataFrame:
    """Keys whose events carry two or more distinct non-NULL values of ``attr``.

    Distinct values are counted after collapsing to one row per (key, value), so a key
    with a great many events costs one row per value it holds.
    """
    evs = events.where(F.col(key).isNotNull())
    per_value = evs.where(F.col(attr).isNotNull()).groupBy(key, attr).agg(F.min(seq).alias("_first_seq"))
    moved = per_value.groupBy(key).agg(
        F.count("*").alias("customers"), F.min_by(attr, "_first_seq").alias("first_customer_id")
    ).where("customers > 1")
    latest = evs.groupBy(key).agg(F.max_by(attr, seq).alias("current_customer_id"))
    return moved.join(latest, key).select(
        key, F.col("customers").cast("bigint").alias("customers"), "first_customer_id", "current_customer_id"
    )


def late_arrivals(events: DataFrame, key: str = "order_id", seq: str = "tx_seq", batch: str = "source_file") -> DataFrame:
    """Events kept from a file whose sequence lies below a cut-off of an earlier-named file.

    ``prior_cutoff`` is the highest cut-off among files named before the event's file. The
    per-file table is one row per file, so its running maximum is a small window.
    """
    cut = events.groupBy(F.col(batch).alias("_f")).agg(F.max(seq).alias("_cut"))
    before = Window.orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)
    prior = cut.select("_f", F.max("_cut").over(before).alias("prior_cutoff")).where(F.col("prior_cutoff").isNotNull())
    prior = broadcast_if_small(prior)
    return events.join(prior, events[batch] == prior["_f"]).where(
        F.col(seq) < F.col("prior_cutoff")
    ).select(seq, key, batch, "prior_cutoff")


def clock_skew_events(
    events: DataFrame, key: str = "order_id", seq: str = "tx_seq", ts: str = "changed_at"
) -> DataFrame:
    """Events whose source time is earlier than that of the key's previous event.

    The sequence number orders events; the source clock may disagree. Each row shows how
    far the clock went back (``skew_seconds``), so a skewed source can be traced.
    """
    evs = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, seq, ts)
    ranked = rank_and_previous(evs, key, seq, carry=[ts])
    back = F.col(ts) < F.col(f"prev_{ts}")
    skew = F.unix_micros(F.col(f"prev_{ts}").cast("timestamp")) - F.unix_micros(F.col(ts).cast("timestamp"))
    return ranked.where(back).select(
        key, seq, ts, F.col(f"prev_{seq}").alias("previous_tx_seq"), F.col(f"prev_{ts}").alias("previous_changed_at"),
        (skew / F.lit(1_000_000)).cast("double").alias("skew_seconds"),
    )


def status_transitions(
    events: DataFrame, key: str = "order_id", seq: str = "tx_seq", status: str = "status", batch: str = "source_file"
) -> DataFrame:
    """Per file, how many events moved an order from one status to another.

    An event counts under the file it was kept from, with the status of the key's
    previous event. ``is_first`` tells a key's first event, which has none, from one whose
    previous status was NULL. Repeats of the same status count too.
    """
    evs = events.where(F.col(key).isNotNull()).select(key, seq, status, batch)
    ranked = rank_and_previous(evs, key, seq, carry=[status])
    return ranked.groupBy(
        F.col(batch).alias("batch"), F.col(f"prev_{seq}").isNull().alias("is_first"),
        F.col(f"prev_{status}").alias("from_status"), F.col(status).alias("to_status"),
    ).agg(F.count("*").cast("bigint").alias("events"))
