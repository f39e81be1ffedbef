"""Read-only jobs over a source folder: each takes (spark, source_dir) and returns a DataFrame.

The folder holds the landing table ``order_change_log``, the manifest ``loaded_files``,
the audit log ``metadata_audit`` and the queue ``incoming_lines``. The landed log is the
change rows of files the manifest lists.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key
from tidemark.operators import apply as apply_ops
from tidemark.operators import asof, dedupe, quality, reports, timeline
from tidemark.plans import orders
from tidemark.plans.inputs import Inputs
from tidemark.schemas import (
    ACCEPTED_OPS,
    ACCEPTED_STATUSES,
    PAYLOAD_COLUMNS,
    STAGE_COLUMNS,
)
from tidemark.session import reusable

# Columns the snapshot jobs need from each event.
AS_OF_INPUT = ("order_id", "op", "status", "amount")

from tidemark.sources import incoming


def stage_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed delivery with its record key ``<file>:<row>``; repeats stay."""
    return Inputs(spark, source_dir).stage


def order_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The surrogate key of every distinct order id in the landed log (NULL is one id)."""
    ids = Inputs(spark, source_dir).landed.select("order_id").distinct()
    return ids.select("order_id", surrogate_key("order_id").alias("order_key"))


def dedupe_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated log: the earliest landing of each sequence number."""
    return Inputs(spark, source_dir).events.select(*STAGE_COLUMNS)


def latest_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole event row with the highest sequence number of each order."""
    return apply_ops.latest_per_key(Inputs(spark, source_dir).events, "order_id", "tx_seq").select(*STAGE_COLUMNS)


def sticky_delete_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event with its order's sticky ``is_deleted`` and earliest ``deleted_at``."""
    return apply_ops.sticky_delete(Inputs(spark, source_dir).events, "order_id", "op", "changed_at")


def apply_cdc(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: the latest event's columns plus the sticky delete flags."""
    return apply_ops.apply_cdc(Inputs(spark, source_dir).events, "order_id", "tx_seq", "op", "changed_at")


def order_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every order."""
    return Inputs(spark, source_dir).current


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order dimension, stamped with the time of the latest load."""
    inp = Inputs(spark, source_dir)
    return orders.dim_order(inp.current, inp.run_time)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension: every customer id seen on any event."""
    inp = Inputs(spark, source_dir)
    return orders.dim_customer(inp.events_of("customer_id"), inp.run_time)


def fact_order_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change history fact: one row per event."""
    inp = Inputs(spark, source_dir)
    return orders.fact_order_change(inp.events, inp.run_time)


def open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders never deleted, whatever their status."""
    return orders.open_orders(Inputs(spark, source_dir).current)


# --- checks ------------------------------------------------------------------------

def _value_rows(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every duplicated value of the nine key columns of a build."""
    t = Inputs(spark, source_dir).build().tables()
    found = quality.failing_rows(t, [c for c in orders.ORDER_CHECKS if c.test == "unique"])
    return found.select("relation", "column_name", "value", F.col("rows").alias("occurrences"))


def check_not_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the nineteen not-null checks of a build."""
    t = Inputs(spark, source_dir).build().tables()
    checks = [c for c in orders.ORDER_CHECKS if c.test == "not_null"]
    return quality.run_checks(t, checks).select(
        "relation", "column_name", F.col("failures").alias("null_rows"), "passed"
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of op and status outside their closed lists, with counts."""
    t = Inputs(spark, source_dir).build().tables()
    return _value_rows([
        quality.check_accepted_values(t[rel], col, values).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"), F.col("occurrences").cast("bigint").alias("occurrences"),
        )
        for rel, col, values in orders.ACCEPTED_CHECKS
    ])


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order customers missing from the customer dimension; fact orders missing from dim_order."""
    t = Inputs(spark, source_dir).build().tables()
    return _value_rows([
        quality.check_relationships(t[rel], col, t[parent], field).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"), F.col("child_rows").cast("bigint").alias("child_rows"),
        )
        for rel, col, parent, field in orders.RELATIONSHIP_CHECKS
    ])


def check_no_deleted_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders that the order dimension flags as deleted."""
    b = Inputs(spark, source_dir).build()
    return orders.no_deleted_open(b.open, b.dim_order)


def check_no_resurrection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete events whose order the dimension does not flag as deleted."""
    b = Inputs(spark, source_dir).build()
    return orders.no_resurrection(b.fact, b.dim_order)


def run_data_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of each of the 38 checks of a build; the failing rows are stored as a table in the shared folder."""
    failures = reusable(quality.failing_rows(Inputs(spark, source_dir).build().tables(), orders.ORDER_CHECKS), "failures")
    return quality.check_results(failures, orders.ORDER_CHECKS)


def check_counts_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: rows failing each stage rule."""
    return reports.file_profile(Inputs(spark, source_dir).landed, ACCEPTED_OPS, ACCEPTED_STATUSES)


# --- deliveries --------------------------------------------------------------------

def conflicting_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequence numbers delivered with different payloads, and which columns differ."""
    return dedupe.conflicting_redeliveries(Inputs(spark, source_dir).landed, PAYLOAD_COLUMNS)


def same_file_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequence numbers occurring more than once inside one landed file."""
    return dedupe.same_file_duplicates(Inputs(spark, source_dir).landed, PAYLOAD_COLUMNS)


def redelivered_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries whose sequence number an earlier-named file already carried."""
    flagged = Inputs(spark, source_dir).flagged
    return flagged.where("is_redelivered").select("source_file", "row_num", "tx_seq", "order_id", "op")


def first_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries no earlier-named file carried."""
    flagged = Inputs(spark, source_dir).flagged
    return flagged.where(~F.col("is_redelivered")).select("source_file", "row_num", "tx_seq", "order_id", "op")


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events kept from a file below the cut-off of an earlier-named file."""
    inp = Inputs(spark, source_dir)
    return timeline.late_arrivals(reusable(inp.events_of("order_id")))


def manifest_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files listed without landed rows, and files landed but never listed."""
    inp = Inputs(spark, source_dir)
    landed = inp.change_log.groupBy("source_file").agg(F.count("*").alias("landed_rows"))
    listed = inp.manifest.select("source_file").distinct().withColumn("_listed", F.lit(True))
    both = landed.join(listed, "source_file", "full_outer")
    gap = F.when(F.col("_listed").isNull(), F.lit("landed_not_listed")).when(
        F.col("landed_rows").isNull(), F.lit("listed_without_rows")
    )
    return both.select(
        "source_file", gap.alias("gap"), F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows")
    ).where(F.col("gap").isNotNull())


# --- history -----------------------------------------------------------------------

def batch_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest kept sequence number of each file holding events."""
    return asof.batch_cutoffs(Inputs(spark, source_dir).events_of())


def state_as_of_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """State of every order at every batch cut-off."""
    return orders.order_as_of(reusable(Inputs(spark, source_dir).events_of(*AS_OF_INPUT)))


def as_of_counts_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: orders in its snapshot, deleted and open."""
    return asof.as_of_counts(reusable(Inputs(spark, source_dir).events_of("order_id", "op")))


def snapshot_changes_between_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that appeared, changed or dropped out between consecutive batch snapshots."""
    return asof.snapshot_changes(reusable(Inputs(spark, source_dir).events_of(*AS_OF_INPUT)))


def middle_batch_cutoff(events: DataFrame) -> int | None:
    """Cut-off of the file at position ceil(n/2), by name, among the n files holding events."""
    cuts = asof.batch_cutoffs(events)
    before = max(0, math.ceil(cuts.count() / 2) - 1)
    middle = cuts.orderBy("batch").offset(before).first()
    return None if middle is None else middle["cutoff_tx_seq"]


def state_as_of_sequence(spark: SparkSession, source_dir: str, cutoff: int | None = None) -> DataFrame:
    """Point-in-time state of every order at a sequence number (default: the middle batch's cut-off)."""
    inp = Inputs(spark, source_dir)
    ev = inp.kept_events if cutoff is None else inp.events
    if cutoff is None:
        cutoff = middle_batch_cutoff(ev)
    if cutoff is None:
        return orders.order_current(ev.limit(0))
    return orders.order_current(ev.where(F.col("tx_seq") <= F.lit(cutoff)))


def touched_by_last_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders, marking those whose winning event came from the latest load."""
    inp = Inputs(spark, source_dir)
    last = inp.manifest.orderBy(F.desc("loaded_at"), F.desc("source_file")).limit(1).select(
        F.col("source_file").alias("_last_file")
    )
    winners = inp.events.join(F.broadcast(last), inp.events["source_file"] == last["_last_file"]).select(
        F.col("tx_seq").alias("_won_seq")
    )
    cur = inp.current
    joined = cur.join(winners, cur["latest_tx_seq"] == winners["_won_seq"], "left")
    return joined.select("order_id", "latest_tx_seq", "is_deleted", F.col("_won_seq").isNotNull().alias("touched"))


def change_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's events in sequence beside its current state."""
    inp = Inputs(spark, source_dir)
    ev = inp.kept_events
    return timeline.change_timeline(ev, orders.order_current(ev))


def events_after_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates and inserts that arrived for an order after its first delete."""
    return timeline.events_after_delete(reusable(Inputs(spark, source_dir).events_of("order_id", "op", "status", "amount")))


def noop_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates whose customer, status and amount equal the order's previous event."""
    inp = Inputs(spark, source_dir)
    return timeline.noop_updates(reusable(inp.events_of("order_id", "op", "customer_id", "status", "amount")))


def orders_with_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose events name more than one customer."""
    return timeline.keys_with_moves(reusable(Inputs(spark, source_dir).events_of("order_id", "customer_id")))


# --- reports -----------------------------------------------------------------------

def batch_op_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: inserts, updates, deletes, other ops, redeliveries and total."""
    return reports.batch_op_counts(Inputs(spark, source_dir).flagged)


def cdc_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One headline row: orders total, open, deleted, changes applied, redeliveries ignored."""
    inp = Inputs(spark, source_dir)
    ev = reusable(inp.events_of("order_id", "op", "changed_at"))
    return reports.headline_totals(apply_ops.delete_flags(ev, "order_id", "op", "changed_at"), ev, inp.flagged)


def batch_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each landed file adds to the headline totals."""
    inp = Inputs(spark, source_dir)
    return reports.batch_deltas(inp.events_of("order_id", "op"), inp.flagged)


def batch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file in name order: op counts, open orders and fact rows after loading it."""
    inp = Inputs(spark, source_dir)
    return reports.batch_history(reusable(inp.events_of("order_id", "op")), inp.flagged)


def sample_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 120 fact rows ordered by every column, NULLs last."""
    ev = Inputs(spark, source_dir).events
    cols = ["tx_seq", "order_id", "customer_id", "op", "status", "amount", "changed_at", "source_file"]
    return reports.sample_rows(ev, 120, cols)


def recent_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest 200 rows of the audit log."""
    return reports.recent_audit(Inputs(spark, source_dir).audit, 200)


def approx_distinct_orders_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders each landed file touches."""
    return reports.approx_distinct_per_batch(Inputs(spark, source_dir).landed)


def approx_cdc_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated headline totals."""
    return reports.approx_headline_totals(Inputs(spark, source_dir).landed)


# --- the queue ---------------------------------------------------------------------

def read_change_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data rows of every queued file as text, bound by header name, with file and row number."""
    return incoming.read_change_lines(Inputs(spark, source_dir).incoming)


def type_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queued rows cast to the landing types, naming the columns whose values fail."""
    return incoming.typed_change_lines(Inputs(spark, source_dir).incoming)


def rejected_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value that gets a pending file rejected, with its line and column; stored as a table in the shared folder."""
    inp = Inputs(spark, source_dir)
    found = incoming.rejected_values(inp.incoming).join(inp.manifest.select("source_file"), "source_file", "left_anti")
    return reusable(found, "rejected-values")


def rejected_incoming_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queued files holding an unparseable value, which would be rejected whole."""
    inp = Inputs(spark, source_dir)
    return incoming.rejected_files(incoming.typed_change_lines(inp.incoming), inp.manifest)


def incoming_header_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header layout of each queued file: missing and extra columns, data rows."""
    return incoming.header_layouts(Inputs(spark, source_dir).incoming)


def pending_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queued files not yet loaded, numbered in load order."""
    inp = Inputs(spark, source_dir)
    return incoming.pending_files(inp.incoming, inp.manifest)


def clock_skew_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose source clock reads earlier than the order's previous event."""
    return timeline.clock_skew_events(reusable(Inputs(spark, source_dir).events_of("order_id", "changed_at")))


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file, counts of status moves from the order's previous event."""
    return timeline.status_transitions(reusable(Inputs(spark, source_dir).events_of("order_id", "status")))
