"""The order warehouse's relations, built from the landed log.

stage -> events (deduped log) -> current -> dim_order -> dm_open_orders
                              -> fact_order_change -> dm_order_as_of
                              -> dim_customer
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key
from tidemark.operators import apply as apply_ops
from tidemark.operators import asof as asof_ops
from tidemark.operators.dedupe import dedupe_changes
from tidemark.operators.quality import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)
from tidemark.schemas import (
    ACCEPTED_OPS,
    ACCEPTED_STATUSES,
    CURRENT_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    DIM_ORDER_COLUMNS,
    FACT_COLUMNS,
    OPEN_ORDER_COLUMNS,
)
from tidemark.sources.tables import record_key, stage_changes

KEY = "order_id"
SEQ = "tx_seq"


def events(stage: DataFrame, part: Column | None = None) -> DataFrame:
    """The deduplicated log: the earliest landing of each sequence number, dealt by ``part`` if given.

    The record key follows from file and row, so it is made after the shuffle and not carried through it.
    """
    kept = dedupe_changes(stage.drop("record_key"), SEQ, ("source_file", "row_num"), part)
    return kept.withColumn("record_key", record_key()).select(*stage.columns) if "record_key" in stage.columns else kept


def order_current(events_df: DataFrame) -> DataFrame:
    """Current state per order: latest values, latest sequence and sticky delete flags."""
    slim = events_df.select(KEY, "customer_id", "status", "amount", "changed_at", SEQ, "op")
    applied = apply_ops.apply_cdc(slim, KEY, SEQ, "op", "changed_at")
    return applied.select(
        KEY, "customer_id", "status", "amount", "changed_at",
        F.col(SEQ).alias("latest_tx_seq"), "is_deleted", "deleted_at",
    )


def _run_time(run_ts: datetime) -> F.Column:
    return F.lit(run_ts).cast("timestamp")


def dim_order(current: DataFrame, run_ts: datetime) -> DataFrame:
    """The order dimension: current state with order and customer surrogate keys."""
    return current.select(
        surrogate_key(KEY).alias("order_key"),
        surrogate_key("customer_id").alias("customer_key"),
        *CURRENT_COLUMNS,
        _run_time(run_ts).alias("run_timestamp"),
    ).select(*DIM_ORDER_COLUMNS)


def dim_customer(events_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Every customer seen on any event, superseded and deleted ones included."""
    ids = events_df.select("customer_id").distinct()
    return ids.select(
        surrogate_key("customer_id").alias("customer_key"), "customer_id", _run_time(run_ts).alias("run_timestamp")
    ).select(*DIM_CUSTOMER_COLUMNS)


def fact_order_change(events_df: DataFrame, run_ts: datetime) -> DataFrame:
    """The change history: one row per event with the file it first arrived in."""
    return events_df.select(
        SEQ, KEY, "customer_id", "op", "status", "amount", "changed_at", "source_file",
        _run_time(run_ts).alias("run_timestamp"),
    ).select(*FACT_COLUMNS)


def open_orders(current_or_dim: DataFrame) -> DataFrame:
    """Orders never deleted, whatever their status."""
    return current_or_dim.where(~F.col("is_deleted")).select(*OPEN_ORDER_COLUMNS)


def order_as_of(fact: DataFrame) -> DataFrame:
    """State of every order at every batch cut-off."""
    return asof_ops.state_as_of_batches(fact, KEY, SEQ, "op", "source_file", ("status", "amount"))


@dataclass
class OrderBuild:
    """All relations of one build, lazily defined from one landed log."""

    stage: DataFrame
    events: DataFrame
    current: DataFrame
    dim_order: DataFrame
    dim_customer: DataFrame
    fact: DataFrame
    open: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "stage": self.stage,
            "deduped": self.events,
            "current": self.current,
            "dim_order": self.dim_order,
            "dim_customer": self.dim_customer,
            "fact": self.fact,
            "open": self.open,
        }


def build_relations(landed: DataFrame, run_ts: datetime) -> OrderBuild:
    stage = stage_changes(landed)
    ev = events(stage)
    cur = order_current(ev)
    dim = dim_order(cur, run_ts)
    return OrderBuild(
        stage=stage,
        events=ev,
        current=cur,
        dim_order=dim,
        dim_customer=dim_customer(ev, run_ts),
        fact=fact_order_change(ev, run_ts),
        open=open_orders(dim),
    )


# --- the 38 checks of a build -------------------------------------------------------

UNIQUE_CHECKS = [
    ("stage", "record_key"), ("deduped", "tx_seq"), ("current", "order_id"),
    ("dim_order", "order_key"), ("dim_order", "order_id"),
    ("dim_customer", "customer_key"), ("dim_customer", "customer_id"),
    ("fact", "tx_seq"), ("open", "order_id"),
]

NOT_NULL_CHECKS = [
    ("stage", "record_key"), ("stage", "op"), ("stage", "order_id"), ("stage", "tx_seq"),
    ("deduped", "tx_seq"), ("deduped", "op"),
    ("current", "order_id"), ("current", "is_deleted"),
    ("dim_order", "order_key"), ("dim_order", "order_id"), ("dim_order", "customer_key"),
    ("dim_order", "customer_id"), ("dim_order", "is_deleted"),
    ("dim_customer", "customer_key"), ("dim_customer", "customer_id"),
    ("fact", "tx_seq"), ("fact", "order_id"), ("fact", "op"),
    ("open", "order_id"),
]

ACCEPTED_CHECKS = [
    ("stage", "op", ACCEPTED_OPS),
    ("deduped", "op", ACCEPTED_OPS), ("deduped", "status", ACCEPTED_STATUSES),
    ("dim_order", "status", ACCEPTED_STATUSES),
    ("fact", "op", ACCEPTED_OPS), ("fact", "status", ACCEPTED_STATUSES),
]

RELATIONSHIP_CHECKS = [
    ("dim_order", "customer_id", "dim_customer", "customer_id"),
    ("fact", "order_id", "dim_order", "order_id"),
]


def no_deleted_open(open_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Open orders that the dimension flags as deleted."""
    deleted = dim.where(F.col("is_deleted")).select(F.col(KEY).alias("_deleted_id"))
    return open_df.join(deleted, open_df[KEY] == deleted["_deleted_id"]).select(open_df[KEY], open_df["status"])


def no_resurrection(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Delete events whose order the dimension does not flag as deleted."""
    live = dim.where(~F.col("is_deleted")).select(F.col(KEY).alias("_live_id"))
    deletes = fact.where(F.col("op") == F.lit("D"))
    return deletes.join(live, deletes[KEY] == live["_live_id"]).select(deletes[SEQ], deletes[KEY])


# The key of each relation's rows; deliveries are looked at again file by file.
ROW_KEYS = {
    "stage": "source_file", "deduped": SEQ, "current": KEY, "dim_order": KEY,
    "dim_customer": "customer_id", "fact": SEQ, "open": KEY,
}


def _unique(rel: str, col: str) -> Check:
    return Check(rel, "unique", col, "source_file" if rel == "stage" else col, lambda t: check_unique(t[rel], col))


def _not_null(rel: str, col: str) -> Check:
    return Check(rel, "not_null", col, ROW_KEYS[rel], lambda t: check_not_null(t[rel], col))


def _accepted(rel: str, col: str, values) -> Check:
    return Check(rel, "accepted_values", col, ROW_KEYS[rel], lambda t: check_accepted_values(t[rel], col, values),
                 values=tuple(values))


def _relationship(rel: str, col: str, parent: str, field: str) -> Check:
    return Check(
        rel, "relationships", col, col, lambda t: check_relationships(t[rel], col, t[parent], field), rows_col="child_rows"
    )


ORDER_CHECKS: list[Check] = (
    [_unique(r, c) for r, c in UNIQUE_CHECKS]
    + [_not_null(r, c) for r, c in NOT_NULL_CHECKS]
    + [_accepted(r, c, v) for r, c, v in ACCEPTED_CHECKS]
    + [_relationship(r, c, p, f) for r, c, p, f in RELATIONSHIP_CHECKS]
    + [
        Check("rules", "no_deleted_open", "", KEY, lambda t: no_deleted_open(t["open"], t["dim_order"])),
        Check("rules", "no_resurrection", "", KEY, lambda t: no_resurrection(t["fact"], t["dim_order"])),
    ]
)


def _null_safe_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    k = keys.select(F.col(KEY).alias("_k"))
    return df.join(k, df[KEY].eqNullSafe(k["_k"]), how).select(*df.columns)


def changed_current(prev: DataFrame, events_now: DataFrame, winners: DataFrame, stored_same: DataFrame) -> DataFrame:
    """Current state of the orders a batch changed; an order that lost all its events has no row.

    ``winners`` are the kept copies of the batch's sequence numbers and ``stored_same``
    the stored events of those numbers before the batch. An order that only gains events
    is advanced from its current row: the latest event is a maximum, the delete flag an
    OR and the delete time a minimum, so old and new merge without its history. An order
    that lost an event to a copy with an earlier file name is recomputed from its events.
    """
    arrival = ["tx_seq", "source_file", "row_num"]
    lost = stored_same.join(winners.select(*arrival), arrival, "left_anti")
    gained = winners.join(stored_same.select(*arrival), arrival, "left_anti")
    rebuild_keys = lost.select(KEY).distinct()
    advance_keys = _null_safe_keys(gained.select(KEY).distinct(), rebuild_keys, "left_anti")
    old_rows = _null_safe_keys(prev, advance_keys, "left_semi").select(
        KEY, "customer_id", "status", "amount", "changed_at", F.col("latest_tx_seq").alias(SEQ),
        F.col("is_deleted").alias("_del"), F.col("deleted_at").alias("_del_at"),
    )
    deleting = F.coalesce(F.col("op") == F.lit("D"), F.lit(False))
    new_rows = _null_safe_keys(gained, advance_keys, "left_semi").select(
        KEY, "customer_id", "status", "amount", "changed_at", SEQ,
        deleting.alias("_del"), F.when(deleting, F.col("changed_at")).alias("_del_at"),
    )
    advanced = old_rows.unionByName(new_rows).groupBy(KEY).agg(
        F.max_by(F.struct("customer_id", "status", "amount", "changed_at", SEQ), F.col(SEQ)).alias("_l"),
        F.bool_or("_del").alias("is_deleted"),
        F.min("_del_at").alias("deleted_at"),
    ).select(
        KEY, "_l.customer_id", "_l.status", "_l.amount", "_l.changed_at",
        F.col(f"_l.{SEQ}").alias("latest_tx_seq"), "is_deleted", "deleted_at",
    )
    rebuilt = order_current(_null_safe_keys(events_now, rebuild_keys, "left_semi"))
    return advanced.unionByName(rebuilt.select(*CURRENT_COLUMNS))


def changed_orders(winners: DataFrame, stored_same: DataFrame) -> DataFrame:
    """Orders whose kept events a batch added, replaced or removed."""
    arrival = ["tx_seq", "source_file", "row_num"]
    lost = stored_same.join(winners.select(*arrival), arrival, "left_anti")
    gained = winners.join(stored_same.select(*arrival), arrival, "left_anti")
    return lost.select(KEY).unionByName(gained.select(KEY)).distinct()
