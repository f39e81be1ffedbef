"""Point-in-time state at batch cut-offs.

A batch's cut-off is the highest sequence number kept from it. The snapshot of a batch is,
for every key with an event at or below the cut-off, the values of the highest such event
and a delete flag that is sticky up to that point. Late events rewrite earlier snapshots,
and cut-offs need not grow with file names.

The plan never compares every event with every cut-off. Distinct cut-off values split the
sequence line into intervals. Each event is placed in its interval by two binary searches
written in SQL functions: one over a bounded number of block ends, one over the cut-offs of
its block. Events are aggregated per key and interval, and carried forward over the
intervals until the key's next event. The window that carries them forward holds at most one
row per interval, so a hot key stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import any_differs, is_op
from tidemark.schemas import DELETE_OP
from tidemark.session import broadcast_if_small, reusable

# The cut-offs are searched in at most this many blocks of equal size.
BLOCKS = 1024


def batch_cutoffs(events: DataFrame, batch: str = "source_file", seq: str = "tx_seq") -> DataFrame:
    """Highest kept sequence number of each batch; batches of only redeliveries have none."""
    return events.groupBy(F.col(batch).alias("batch")).agg(F.max(seq).alias("cutoff_tx_seq"))


def first_at_or_above(cuts: Column, value: Column, most: int) -> Column:
    """0-based place of the first of the sorted ``cuts`` (``most`` or fewer) at or above ``value``.

    The size of ``cuts`` means that ``value`` lies above all of them.
    """
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(most.bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) < value, at + step).otherwise(at)
    )


class CutoffIntervals:
    """The distinct cut-offs of a set of batches, numbered in order, and each batch's interval.

    ``batches`` has ``batch``, ``cutoff_tx_seq`` and the interval number ``_k``. It has one row
    per file and is stored once. Only the block ends, at most BLOCKS numbers, reach the driver.
    """

    def __init__(self, cutoffs: DataFrame):
        in_order = F.dense_rank().over(Window.orderBy("cutoff_tx_seq")) - 1
        known = cutoffs.where(F.col("cutoff_tx_seq").isNotNull())
        self.batches = reusable(known.select("batch", "cutoff_tx_seq", in_order.alias("_k")), "cutoffs")
        self.count = self.batches.agg(F.coalesce(F.max("_k") + 1, F.lit(0))).first()[0]
        self.per_block = max(1, -(-self.count // BLOCKS))
        block = F.floor(F.col("_k") / F.lit(self.per_block)).cast("int").alias("_block")
        self.blocks = self.batches.groupBy(block).agg(F.sort_array(F.collect_set("cutoff_tx_seq")).alias("_cuts"))
        ends = self.blocks.select("_block", F.array_max("_cuts").alias("end")).orderBy("_block").collect()
        self.ends = [r["end"] for r in ends]

    def place(self, rows: DataFrame, seq: str) -> DataFrame:
        """Add ``_k``, the interval of ``seq``, to ``rows``; rows above every cut-off or without one drop out."""
        if not self.ends:
            return rows.limit(0).withColumn("_k", F.lit(0))
        ends = F.split(F.lit(",".join(map(str, self.ends))), ",").cast("array<bigint>")
        found = rows.where(F.col(seq).isNotNull()).withColumn("_block", first_at_or_above(ends, F.col(seq), len(self.ends)))
        found = found.where(F.col("_block") < F.lit(len(self.ends))).join(self.blocks, "_block")
        within = first_at_or_above(F.col("_cuts"), F.col(seq), self.per_block)
        return found.withColumn("_k", F.col("_block") * F.lit(self.per_block) + within).drop("_block", "_cuts")


def _per_interval(
    events: DataFrame, iv: CutoffIntervals, key: str, seq: str, op: str, values: Sequence[str], delete_op: str
) -> DataFrame:
    """One row per key and interval holding events: its last values and whether it deletes."""
    placed = iv.place(events.where(F.col(key).isNotNull()).select(key, seq, op, *values), seq)
    return placed.groupBy(key, "_k").agg(
        F.max_by(F.struct(*values), F.col(seq)).alias("_v"),
        F.bool_or(is_op(op, delete_op)).alias("_del"),
    )


def _turns(
    events: DataFrame, iv: CutoffIntervals, key: str, seq: str, op: str, values: Sequence[str], delete_op: str
) -> DataFrame:
    """Each key's state from interval ``_k`` up to, but without, interval ``_next``."""
    rows = _per_interval(events, iv, key, seq, op, values, delete_op)
    w = Window.partitionBy(key).orderBy("_k")
    return rows.select(
        key,
        "_k",
        "_v",
        F.bool_or("_del").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("is_deleted"),
        F.coalesce(F.lead("_k").over(w), F.lit(iv.count)).alias("_next"),
    )


def state_by_interval(
    events: DataFrame,
    iv: CutoffIntervals,
    key: str = "order_id",
    seq: str = "tx_seq",
    op: str = "op",
    values: Sequence[str] = ("status", "amount"),
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """One row per key and interval index ``_k`` in the key's snapshots, values carried forward."""
    carried = _turns(events, iv, key, seq, op, values, delete_op)
    spread = carried.select(
        key, "_v", "is_deleted", F.explode(F.sequence(F.col("_k"), F.col("_next") - 1)).alias("_k")
    )
    return spread.select(key, "_k", *[F.col(f"_v.{c}").alias(c) for c in values], "is_deleted")


def state_as_of_batches(
    events: DataFrame,
    key: str = "order_id",
    seq: str = "tx_seq",
    op: str = "op",
    batch: str = "source_file",
    values: Sequence[str] = ("status", "amount"),
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """State of every key at every batch cut-off: ``batch, key, *values, is_deleted``."""
    iv = CutoffIntervals(batch_cutoffs(events, batch, seq))
    states = state_by_interval(events, iv, key, seq, op, values, delete_op)
    batches = broadcast_if_small(iv.batches.select("batch", "_k"))
    return states.join(batches, "_k").select("batch", key, *values, "is_deleted")


def as_of_counts(
    events: DataFrame,
    key: str = "order_id",
    seq: str = "tx_seq",
    op: str = "op",
    batch: str = "source_file",
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """Per batch: keys in its snapshot, those deleted and those open, without listing them.

    A key enters every snapshot from its first event's interval on and is deleted from its
    first delete's interval on, so two small histograms and a running sum give the counts.
    """
    iv = CutoffIntervals(batch_cutoffs(events, batch, seq))
    per_key = events.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(seq).alias("_first"), F.min(F.when(is_op(op, delete_op), F.col(seq))).alias("_first_del")
    )
    steps = per_key.select(F.explode(F.array(
        F.struct(F.col("_first").alias("_seq"), F.lit(1).alias("_n"), F.lit(0).alias("_d")),
        F.struct(F.col("_first_del").alias("_seq"), F.lit(0).alias("_n"), F.lit(1).alias("_d")),
    )).alias("e")).select("e.*").where(F.col("_seq").isNotNull())
    placed = iv.place(steps, "_seq").select("_k", "_n", "_d")
    # Every interval has a row, so counts carry over where no key begins or is deleted.
    every = iv.batches.select("_k", F.lit(0).alias("_n"), F.lit(0).alias("_d"))
    hist = placed.unionByName(every).groupBy("_k").agg(F.sum("_n").alias("_n"), F.sum("_d").alias("_d"))
    # One row per distinct cut-off, never per key or event.
    running = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = hist.select(
        "_k",
        F.sum("_n").over(running).alias("orders"),
        F.sum("_d").over(running).alias("deleted_orders"),
    )
    spine = iv.batches.select("batch", "_k")
    joined = spine.join(totals, "_k", "left")
    orders = F.coalesce(joined["orders"], F.lit(0)).cast("bigint")
    deleted = F.coalesce(joined["deleted_orders"], F.lit(0)).cast("bigint")
    return joined.select("batch", orders.alias("orders"), deleted.alias("deleted_orders"),
                         (orders - deleted).alias("open_orders"))


def snapshot_changes(
    events: DataFrame,
    key: str = "order_id",
    seq: str = "tx_seq",
    op: str = "op",
    batch: str = "source_file",
    values: Sequence[str] = ("status", "amount"),
    delete_op: str = DELETE_OP,
) -> DataFrame:
    """What changed between the snapshots of consecutive batches in name order.

    ``change`` is 'new' (absent from the previous snapshot; every row of the first),
    'gone' (absent now, values NULL) or 'changed' (a value or the delete flag differs).
    No snapshot is built: only keys with an event between the two cut-offs can differ, so
    only their states at these two are looked up.
    """
    iv = CutoffIntervals(batch_cutoffs(events, batch, seq))
    turns = reusable(_turns(events, iv, key, seq, op, values, delete_op).drop("_next"), "turns")
    # Nothing exists before interval 0, so all of the first snapshot is new.
    previous = F.coalesce(F.lag("_k").over(Window.orderBy("batch")), F.lit(-1))
    pairs = iv.batches.select("batch", F.col("_k").alias("_cur"), previous.alias("_prev")).where("_cur <> _prev")
    between = F.sequence(F.least("_cur", "_prev") + 1, F.greatest("_cur", "_prev"))
    moved = turns.select(key, "_k").join(pairs.withColumn("_k", F.explode(between)), "_k")
    moved = moved.select("batch", key, "_cur", "_prev").distinct()

    asked = moved.select(key, "batch", F.explode(F.array(
        F.struct(F.col("_cur").alias("_k"), F.lit(True).alias("_now")),
        F.struct(F.col("_prev").alias("_k"), F.lit(False).alias("_now")),
    )).alias("_at")).select(key, "batch", "_at.*")
    known = turns.select(key, "_k", F.struct("_v.*", "is_deleted").alias("_state"))
    # At most three rows per key and batch; a key's turn comes before what is asked of its interval.
    so_far = Window.partitionBy(key).orderBy("_k", F.col("batch").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    answered = known.unionByName(asked, allowMissingColumns=True).select(
        key, "batch", "_now", F.last("_state", ignorenulls=True).over(so_far).alias("_state")
    ).where(F.col("batch").isNotNull())
    both = answered.groupBy("batch", key).agg(
        F.first(F.when(F.col("_now"), F.col("_state")), ignorenulls=True).alias("_is"),
        F.first(F.when(~F.col("_now"), F.col("_state")), ignorenulls=True).alias("_was"),
    )
    cols = [*values, "is_deleted"]
    change = (
        F.when(F.col("_was").isNull(), F.lit("new"))
        .when(F.col("_is").isNull(), F.lit("gone"))
        .when(any_differs([F.col(f"_is.{c}") for c in cols], [F.col(f"_was.{c}") for c in cols]), F.lit("changed"))
    )
    return both.select("batch", key, change.alias("change"), *[F.col(f"_is.{c}").alias(c) for c in cols]).where(
        F.col("change").isNotNull()
    )
