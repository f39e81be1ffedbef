"""Runs of the order warehouse: full rebuild, incremental load, reset, audit and replay.

A run writes new table versions, makes them the warehouse state, appends its audit rows
(once per run id), runs the 38 checks and stores their failing rows, publishes the
versions to readers only if every check passes, and records its files in the manifest
last. A run that stops before the manifest is written is retried as if it never ran.
Failing checks block publication, not the landing of the log: the log stays the source
of truth, and its bad rows are reported on every run until they are corrected upstream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import asof
from tidemark.operators.dedupe import dedupe_changes
from tidemark.operators.quality import as_key, check_results, failing_rows
from tidemark.operators.upsert import upsert_by_key
from tidemark.plans import orders
from tidemark.schemas import (
    AUDIT_SCHEMA,
    CURRENT_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    DIM_ORDER_COLUMNS,
    FACT_COLUMNS,
    LANDING_COLUMNS,
    PUBLISHED_TABLES,
    STAGE_COLUMNS,
)
from tidemark.session import broadcast_if_small, reusable
from tidemark.sources import incoming
from tidemark.sources.store import NEIGHBOURS, Warehouse, neighbours, new_id, part_of
from tidemark.sources.tables import stage_changes


# Tables a run writes as versions, with their keys; the two datamarts are views over them.
TABLE_KEYS = {
    "events": "tx_seq", "current": "order_id", "dim_order": "order_id", "dim_customer": "customer_id", "fact_order_change": "tx_seq",
}
STORED = list(TABLE_KEYS)


def naive_utc(ts: datetime) -> datetime:
    """UTC wall clock without a zone, as the audit and manifest store it."""
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@dataclass
class RunResult:
    run_id: str
    status: str  # 'published', 'failed', 'empty' or 'rejected'
    checks: list = field(default_factory=list)
    counts: dict = field(default_factory=dict)
    files: list = field(default_factory=list)
    versions: dict = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return self.status in ("published", "empty")

    def table(self, name: str) -> DataFrame:
        return self.versions[name]


def published_views(dim: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    return {"dm_open_orders": orders.open_orders(dim), "dm_order_as_of": orders.order_as_of(fact)}


def published_counts(dim: DataFrame, cust: DataFrame, fact: DataFrame,
                     written: dict[str, int] | None = None) -> dict[str, int]:
    """Row counts of the five published tables.

    Counts taken while the tables were written are used when given; open orders and the
    as-of rows (from its per-batch histogram, without listing the snapshots) share one job.
    """
    written = written or {}
    asof_rows = asof.as_of_counts(fact).select(F.col("orders").alias("n"), F.lit("asof").alias("t"))
    open_rows = dim.where(~F.col("is_deleted")).select(F.lit(1).alias("n"), F.lit("open").alias("t"))
    sums = {r["t"]: r["s"] for r in asof_rows.unionByName(open_rows).groupBy("t").agg(F.sum("n").alias("s")).collect()}
    return {
        "dim_order": written["dim_order"] if "dim_order" in written else dim.count(),
        "dim_customer": written["dim_customer"] if "dim_customer" in written else cust.count(),
        "fact_order_change": written["fact_order_change"] if "fact_order_change" in written else fact.count(),
        "dm_open_orders": int(sums.get("open") or 0),
        "dm_order_as_of": int(sums.get("asof") or 0),
    }


def audit_rows(wh: Warehouse, counts: dict[str, int], run_id: str, run_ts: datetime) -> DataFrame:
    at = naive_utc(run_ts)
    return wh.spark.createDataFrame([(m, int(counts[m]), run_id, at) for m in PUBLISHED_TABLES], AUDIT_SCHEMA)


def append_audit_once(wh: Warehouse, rows: DataFrame, run_id: str) -> bool:
    """Append audit rows unless the run id is already logged; True if appended."""
    seen = wh.audit().where(F.col("invocation_id") == F.lit(run_id)).limit(1).count()
    if seen:
        return False
    wh.append_audit(rows)
    return True


def check_tables(stage: DataFrame, versions: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The relations that the checks read."""
    return {
        "stage": stage, "deduped": versions["events"], "current": versions["current"], "dim_order": versions["dim_order"],
        "dim_customer": versions["dim_customer"], "fact": versions["fact_order_change"], "open": orders.open_orders(versions["dim_order"]),
    }


def _finish(wh: Warehouse, versions: dict[str, DataFrame], failures: DataFrame, run_id: str, run_ts: datetime,
            record: tuple[list[str], str] | None = None, audit_id: str | None = None,
            before_record: Callable[[RunResult], None] | None = None) -> RunResult:
    """Store the failing rows, move the pointers, audit, and record the files last."""
    failures.write.mode("errorifexists").parquet(wh.failures_path(run_id))
    results = check_results(wh.spark.read.parquet(wh.failures_path(run_id)), orders.ORDER_CHECKS).collect()
    failed = not all(r["passed"] for r in results)
    at = naive_utc(run_ts)
    wh.publish(STORED, run_id, at, kind="state")
    counts = published_counts(versions["dim_order"], versions["dim_customer"], versions["fact_order_change"], wh.written)
    audit_id = audit_id or run_id
    append_audit_once(wh, audit_rows(wh, counts, audit_id, run_ts), audit_id)
    if not failed:
        wh.publish(STORED, run_id, at, kind="published")
    files, load_id = record or ([], run_id)
    result = RunResult(run_id, "failed" if failed else "published", results, counts, files, versions)
    if before_record is not None:
        before_record(result)
    if files:
        wh.record(wh.spark.createDataFrame([(f,) for f in files], "source_file string"), load_id, at)
    return result


def build(wh: Warehouse, run_ts: datetime, run_id: str | None = None, upsert: bool = True,
          extra_rows: DataFrame | None = None, record: tuple[list[str], str] | None = None, audit_id: str | None = None,
          before_record: Callable[[RunResult], None] | None = None) -> RunResult:
    """Rebuild every table from the landed log (plus ``extra_rows`` not yet recorded).

    With ``upsert`` the dimensions and the fact are merged into their published versions
    by key, so rows the log no longer supports stay; without it they are replaced.
    """
    run_id = run_id or new_id()
    landed = wh.landed()
    if extra_rows is not None:
        landed = landed.unionByName(extra_rows.select(*LANDING_COLUMNS))
    stage = stage_changes(landed)
    n_parts = wh.parts_for(wh.landed_size())
    near = neighbours(landed, "tx_seq", "order_id", "customer_id") if n_parts > 1 else dict.fromkeys(TABLE_KEYS.values(), NEIGHBOURS)

    def write(name: str, df: DataFrame, columns: list[str], dealt: bool = False) -> DataFrame:
        return wh.write_version(name, df.select(*columns), run_id, TABLE_KEYS[name], n_parts, near[TABLE_KEYS[name]], dealt)

    ev = write("events", orders.events(stage, part_of("tx_seq", n_parts, near["tx_seq"])), STAGE_COLUMNS, dealt=True)
    cur = write("current", orders.order_current(ev), CURRENT_COLUMNS)
    dim = orders.dim_order(cur, run_ts)
    cust = orders.dim_customer(ev, run_ts)
    fact = orders.fact_order_change(ev, run_ts)
    # Unless merged with an older version, these two have the rows of the stored events and current state, part by part.
    alike = not upsert or wh.current_run("events") is None
    if upsert:
        dim = upsert_by_key(wh.table("dim_order"), dim, "order_id")
        cust = upsert_by_key(wh.table("dim_customer"), cust, "customer_id")
        fact = upsert_by_key(wh.table("fact_order_change"), fact, "tx_seq")
    versions = {
        "events": ev, "current": cur,
        "dim_order": write("dim_order", dim, DIM_ORDER_COLUMNS, alike),
        "dim_customer": write("dim_customer", cust, DIM_CUSTOMER_COLUMNS),
        "fact_order_change": write("fact_order_change", fact, FACT_COLUMNS, alike),
    }
    failures = failing_rows(check_tables(stage, versions), orders.ORDER_CHECKS)
    return _finish(wh, versions, failures, run_id, run_ts, record, audit_id, before_record)


def merge_events(wh: Warehouse, new_stage: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge newly landed rows into the stored events: the new version, the events that it gained, and the stored ones that these displaced.

    The new rows are ranked together with the stored events of the same sequence numbers, because
    a file with an earlier name displaces them. Events that a redelivery leaves as they are are not written again.
    """
    seqs = reusable(new_stage.where(F.col("tx_seq").isNotNull()).select("tx_seq").distinct(), "sequences")
    stored_same = reusable(wh.rows_of("events", wh.current_run("events"), seqs, "tx_seq"), "stored")
    kept = dedupe_changes(new_stage.unionByName(stored_same), "tx_seq").select(*STAGE_COLUMNS)
    arrival = ["tx_seq", "source_file", "row_num"]
    winners = reusable(kept.join(stored_same.select(*arrival), arrival, "left_anti").select(*STAGE_COLUMNS), "winners")
    displaced = stored_same.join(winners.select("tx_seq"), "tx_seq", "left_semi").select(*STAGE_COLUMNS)
    return wh.merge_version("events", winners, run_id, "tx_seq"), winners, displaced


@dataclass
class OrderChanges:
    """What a batch did to current state."""

    touched: DataFrame  # ids of the orders that gained or lost an event
    before: DataFrame  # their rows before
    after: DataFrame  # and now; an order that lost all its events has none


def merge_current(wh: Warehouse, events_now: DataFrame, winners: DataFrame, stored_same: DataFrame,
                  run_id: str) -> tuple[DataFrame, OrderChanges]:
    """Advance current state by the events that ``merge_events`` kept: the new version, and what changed."""
    touched = reusable(orders.changed_orders(winners, stored_same), "touched")
    before = reusable(wh.rows_of("current", wh.current_run("current"), touched, "order_id"), "before")
    after = reusable(orders.changed_current(before, events_now, winners, stored_same).select(*CURRENT_COLUMNS), "after")
    held = after.select(F.col("order_id").alias("_held"))
    gone = touched.join(held, touched["order_id"].eqNullSafe(held["_held"]), "left_anti")
    return wh.merge_version("current", after, run_id, "order_id", gone), OrderChanges(touched, before, after)


def apply_file_rows(wh: Warehouse, rows: DataFrame, files: list[str], run_ts: datetime,
                    run_id: str | None = None, audit_id: str | None = None,
                    before_record: Callable[[RunResult], None] | None = None) -> RunResult:
    """Land rows of new files and bring every table up to date incrementally.

    Only parts of the tables that hold new or displaced events, or their orders and customers, are
    written, and only what the batch touched is checked again. The files are recorded in the
    manifest last, after a call of ``before_record``. ``audit_id`` names the load in the audit log: a
    load tried again under the same name is logged once.
    """
    run_id = run_id or new_id()
    wh.land(rows, run_id)
    new_rows = wh.landed_by(run_id)
    before = wh.current_run("events")
    if before is None:
        return build(wh, run_ts, run_id, upsert=True, extra_rows=new_rows, record=(files, run_id), audit_id=audit_id, before_record=before_record)
    new_stage = stage_changes(new_rows)
    ev, winners, stored_same = merge_events(wh, new_stage, run_id)
    cur, changes = merge_current(wh, ev, winners, stored_same, run_id)
    dim_rows = reusable(orders.dim_order(changes.after, run_ts), "dim-order")
    cust_rows = reusable(orders.dim_customer(winners, run_ts), "dim-customer")
    versions = {
        "events": ev, "current": cur,
        "dim_order": wh.merge_version("dim_order", dim_rows, run_id, "order_id"),
        "dim_customer": wh.merge_version("dim_customer", cust_rows, run_id, "customer_id"),
        "fact_order_change": wh.merge_version("fact_order_change", orders.fact_order_change(winners, run_ts), run_id, "tx_seq"),
    }
    customers = changes.before.select("customer_id").unionByName(dim_rows.select("customer_id")).unionByName(cust_rows.select("customer_id"))
    touched = {
        "source_file": wh.spark.createDataFrame([(f,) for f in files], "source_file string"),
        "tx_seq": winners.select("tx_seq"), "order_id": changes.touched, "customer_id": customers,
        "order_key": dim_rows.select("order_key"), "customer_key": cust_rows.select("customer_key"),
    }
    failures = updated_failures(wh, run_id, wh.failures_path(before), check_tables(new_stage, versions), touched)
    return _finish(wh, versions, failures, run_id, run_ts, (files, run_id), audit_id, before_record)


# Where the relations of the checks are stored.
CHECKED_TABLES = {"deduped": "events", "current": "current", "dim_order": "dim_order", "dim_customer": "dim_customer", "fact": "fact_order_change"}


def updated_failures(wh: Warehouse, run_id: str, previous: str, tables: dict[str, DataFrame], touched: dict[str, DataFrame]) -> DataFrame:
    """Failures of all checks after a load, from those stored before it and the keys it ``touched``.

    Whether a row or value fails depends only on rows that share the check's key. So failures of
    touched keys are found anew, over all rows with these keys, and the others stay. ``tables``
    holds the new versions, but only the load's own deliveries as ``stage``.
    """
    stored = wh.spark.read.parquet(previous)
    named = [keys.select(F.lit(name).alias("key_name"), as_key(name).alias("key")) for name, keys in touched.items()]
    again = broadcast_if_small(reusable(reduce(DataFrame.unionByName, named).distinct(), "touched-keys"))
    parts = [stored.join(again, ["key_name", "key"], "left_anti")]
    for name, typed in touched.items():
        keys = again.where(F.col("key_name") == name).select(F.col("key").try_cast(typed.schema[name].dataType).alias(name))
        with_key = {"stage": tables["stage"]}
        for relation, table in CHECKED_TABLES.items():
            if TABLE_KEYS[table] == name:
                with_key[relation] = wh.rows_of(table, run_id, keys, name)
            elif name in tables[relation].columns:
                with_key[relation] = tables[relation].join(keys.toDF("_key"), F.col(name).eqNullSafe(F.col("_key")), "left_semi")
        if name == "order_id":
            with_key["open"] = orders.open_orders(with_key["dim_order"])
        parts.append(failing_rows(with_key, [c for c in orders.ORDER_CHECKS if c.key == name]))
    return reduce(DataFrame.unionByName, parts)


def next_pending(wh: Warehouse, queue: DataFrame) -> str | None:
    """Stem of the first queued file the manifest does not list, by code point."""
    first = incoming.pending_files(queue, wh.manifest()).where(F.col("queue_position") == 1).first()
    return None if first is None else first["source_file"]


def file_lines(queue: DataFrame, stem: str) -> DataFrame:
    """Lines of one queued file; a plain IN on the name, so the scan can skip other files."""
    return queue.where(F.col("file_name").isin(stem, f"{stem}.csv"))


def load_next(wh: Warehouse, queue: DataFrame, run_ts: datetime, run_id: str | None = None) -> RunResult:
    """Land the first pending file and update every table; a no-op on an empty queue.

    A file with an unparseable value is rejected: nothing is landed or recorded, and the
    run stops, so the same file is tried again next time.
    """
    run_id = run_id or new_id()
    stem = next_pending(wh, queue)
    if stem is None:
        return RunResult(run_id, "empty")
    lines = file_lines(queue, stem)
    typed = incoming.typed_change_lines(lines)
    if not typed.where(F.col("bad_columns").isNotNull()).isEmpty():
        wh.reject(incoming.rejected_values(lines), run_id)
        return RunResult(run_id, "rejected", files=[stem])
    return apply_file_rows(wh, typed.select(*LANDING_COLUMNS), [stem], run_ts, run_id)


def ingest(wh: Warehouse, queue: DataFrame, loaded_at: datetime, load_id: str | None = None, files: DataFrame | None = None) -> None:
    """Land every pending file without a value that fails to parse; such values are logged as rejections.

    ``files`` names the files of the queue (``source_file``), those without a line included; by default they are taken from its lines.
    """
    load_id = load_id or new_id()
    listed = broadcast_if_small(wh.manifest().select("source_file").distinct())
    pending = queue.withColumn("source_file", incoming.file_stem(F.col("file_name"))).join(listed, "source_file", "left_anti").drop("source_file")
    bad = reusable(incoming.rejected_values(pending), "rejected")
    wh.reject(bad, load_id)
    rejected = broadcast_if_small(bad.select("source_file").distinct())
    typed = incoming.typed_change_lines(pending).join(rejected, "source_file", "left_anti")
    wh.land(typed.select(*LANDING_COLUMNS), load_id)
    landed = incoming.queued_files(pending) if files is None else files.join(listed, "source_file", "left_anti")
    wh.record(landed.join(rejected, "source_file", "left_anti"), load_id, naive_utc(loaded_at))


def reset(wh: Warehouse, run_ts: datetime, run_id: str | None = None) -> RunResult:
    """Start an empty epoch: no manifest, no landed rows, empty tables; the audit log stays."""
    run_id = run_id or new_id()
    wh.start_epoch(naive_utc(run_ts))
    return build(wh, run_ts, run_id, upsert=False)


def rebuild_counts(events: DataFrame) -> dict[str, int]:
    """The published tables' sizes that a rebuild from these events gives."""
    row = events.agg(
        F.count_distinct(F.coalesce(F.col("order_id").cast("string"), F.lit("<null>"))).alias("o"),
        F.count_distinct(F.coalesce(F.col("customer_id").cast("string"), F.lit("<null>"))).alias("c"),
        F.count("*").alias("f"),
    ).first()
    cur = orders.order_current(events)
    open_n = cur.where(~F.col("is_deleted")).count()
    asof_rows = asof.as_of_counts(events).agg(F.sum("orders")).first()[0] or 0
    return {"dim_order": row["o"], "dim_customer": row["c"], "fact_order_change": row["f"],
            "dm_open_orders": open_n, "dm_order_as_of": int(asof_rows)}


def state_counts(wh: Warehouse, result: RunResult) -> dict[str, int]:
    """Sizes after a load, from the tables that it maintains.

    Current state has one row per order with an event, unlike the dimension, which keeps rows of
    orders whose only event was displaced. Customers are counted from the events for the same reason.
    """
    customers = result.table("events").select("customer_id").distinct().count()
    return {
        "dim_order": wh.written["current"], "dim_customer": customers, "fact_order_change": wh.written["events"],
        "dm_open_orders": result.table("current").where(~F.col("is_deleted")).count(), "dm_order_as_of": result.counts["dm_order_as_of"],
    }


def replay(wh: Warehouse, landed: DataFrame, run_ts: datetime) -> list[dict]:
    """Load the files of ``landed`` one at a time in name order; sizes after each load."""
    files = [r[0] for r in landed.select("source_file").distinct().orderBy("source_file").collect()]
    report = []
    for i, f in enumerate(files, start=1):
        run_ts = run_ts + timedelta(seconds=1)
        result = apply_file_rows(wh, landed.where(F.col("source_file") == F.lit(f)), [f], run_ts)
        report.append({"batch": f, "batch_number": i, **state_counts(wh, result)})
    return report
