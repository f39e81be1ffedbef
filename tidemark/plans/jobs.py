"""Warehouse jobs over a source folder: each takes (spark, source_dir) and returns a DataFrame.

Each job opens a new warehouse in the shared folder (``spark.checkpoint.dir``) that starts
from the folder's landing table, manifest and audit log, read in place. It runs, and
returns what it wrote, read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import orders
from tidemark.plans import warehouse as runs
from tidemark.plans.inputs import Inputs
from tidemark.schemas import (
    DIM_ORDER_COLUMNS,
    FACT_COLUMNS,
    LANDING_COLUMNS,
    PUBLISHED_TABLES,
)
from tidemark.session import fresh_dir, reusable
from tidemark.sources import export
from tidemark.sources.store import Warehouse, new_id, open_warehouse
from tidemark.sources.tables import stage_changes

COUNT_SCHEMA = "model_name string, row_count bigint"


def _warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    return open_warehouse(spark, fresh_dir(spark, label), source_dir)


def _counts_frame(spark: SparkSession, counts: dict[str, int], schema: str = COUNT_SCHEMA) -> DataFrame:
    return spark.createDataFrame([(m, int(counts[m])) for m in PUBLISHED_TABLES], schema)


def _completed(result: runs.RunResult) -> runs.RunResult:
    """The run, once it has written its tables; failing checks only held back publication."""
    if result.status not in ("published", "failed", "empty", "rejected"):
        raise RuntimeError(f"run {result.run_id} ended as {result.status}")
    return result


def build_order_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table from the landed log, check, publish and audit; the order dimension."""
    inp = Inputs(spark, source_dir)
    wh = _warehouse(spark, source_dir, "build")
    result = _completed(runs.build(wh, inp.run_time))
    return result.table("dim_order")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every published table from the landed log alone; each table's row count."""
    inp = Inputs(spark, source_dir)
    wh = _warehouse(spark, source_dir, "refresh")
    result = _completed(runs.build(wh, inp.run_time, upsert=False))
    return _counts_frame(spark, result.counts)


def audit_row_counts(spark: SparkSession, source_dir: str, run_id: str | None = None,
                     run_ts: datetime | None = None) -> DataFrame:
    """Row counts of a rebuild, appended to the audit log once per run id; the appended rows."""
    inp = Inputs(spark, source_dir)
    run_ts = run_ts or inp.run_time
    run_id = run_id or new_id()
    wh = _warehouse(spark, source_dir, "audit")
    counts = runs.rebuild_counts(inp.events)
    rows = runs.audit_rows(wh, counts, run_id, run_ts)
    runs.append_audit_once(wh, rows, run_id)
    return wh.audit().where(F.col("invocation_id") == F.lit(run_id))


def reset_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset: empty manifest and tables, audit kept and given a zero-count build."""
    inp = Inputs(spark, source_dir)
    wh = _warehouse(spark, source_dir, "reset")
    _completed(runs.reset(wh, inp.run_time + timedelta(seconds=1)))
    sizes = {
        "order_change_log": wh.landed().count(),
        "loaded_files": wh.manifest().count(),
        "dim_order": wh.table("dim_order").count(),
        "dim_customer": wh.table("dim_customer").count(),
        "fact_order_change": wh.table("fact_order_change").count(),
        "metadata_audit": wh.audit().count(),
    }
    views = runs.published_views(wh.table("dim_order"), wh.table("fact_order_change"))
    sizes.update({k: v.count() for k, v in views.items()})
    names = ["order_change_log", "loaded_files", *PUBLISHED_TABLES, "metadata_audit"]
    return spark.createDataFrame([(n, int(sizes[n])) for n in names], "table_name string, row_count bigint")


def load_next_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then load the first pending queued file; the order dimension after."""
    inp = Inputs(spark, source_dir)
    wh = _warehouse(spark, source_dir, "load")
    _completed(runs.build(wh, inp.run_time))
    _completed(runs.load_next(wh, inp.incoming, inp.run_time + timedelta(hours=1)))
    return wh.table("dim_order")


def ingest_change_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every accepted pending queued file and record it; the rows landed."""
    inp = Inputs(spark, source_dir)
    wh = _warehouse(spark, source_dir, "ingest")
    before = wh.manifest().select("source_file")
    runs.ingest(wh, inp.incoming, inp.run_time + timedelta(hours=1))
    return wh.landed().join(before, "source_file", "left_anti").select(*LANDING_COLUMNS)


def replay_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed files one at a time in name order; every table's size after each load."""
    inp = Inputs(spark, source_dir)
    wh = Warehouse(spark, fresh_dir(spark, "replay"))
    report = runs.replay(wh, inp.landed, inp.run_time)
    schema = ("batch string, batch_number bigint, dim_order bigint, dim_customer bigint, "
              "fact_order_change bigint, dm_open_orders bigint, dm_order_as_of bigint")
    cols = ["batch", "batch_number", *PUBLISHED_TABLES]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in report], schema)


def recover_interrupted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rows of files landed but never recorded, and discard them; the files found."""
    wh = _warehouse(spark, source_dir, "recover")
    listed = wh.manifest_rows().select(F.col("source_file").alias("_f"), F.coalesce("load_id", F.lit("")).alias("_l"))
    rows = wh.landing_rows()
    stray = rows.join(
        listed, (rows["source_file"] == listed["_f"]) & (F.coalesce(rows["load_id"], F.lit("")) == listed["_l"]),
        "left_anti",
    )
    found = stray.groupBy("source_file", "load_id").agg(F.count("*").cast("bigint").alias("row_count"))
    found = wh.spark.createDataFrame(found.collect(), "source_file string, load_id string, row_count bigint")
    wh.discard(found)
    return found.groupBy("source_file").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def _greatest_file(inp: Inputs) -> str | None:
    row = inp.landed.agg(F.max("source_file")).first()
    return None if row is None else row[0]


def _times(inp: Inputs) -> tuple[datetime, datetime]:
    t2 = inp.run_time
    return t2 - timedelta(hours=1), t2


def upsert_dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the order dimension with the orders the newest file touched."""
    inp = Inputs(spark, source_dir)
    f = _greatest_file(inp)
    t1, t2 = _times(inp)
    target = orders.dim_order(orders.order_current(orders.events(
        stage_changes(inp.landed.where(F.col("source_file") != F.lit(f))))), t1)
    touched = inp.events.where(F.col("source_file") == F.lit(f)).select("order_id").distinct()
    full = orders.dim_order(inp.current, t2)
    source = full.join(touched, full["order_id"].eqNullSafe(touched["order_id"]), "left_semi")
    wh = Warehouse(spark, fresh_dir(spark, "upsert-dim"))
    run1, run2 = new_id(), new_id()
    n_parts = wh.parts_for(inp.landed.count())
    wh.write_version("dim_order", target.select(*DIM_ORDER_COLUMNS), run1, "order_id", n_parts)
    wh.publish(["dim_order"], run1, runs.naive_utc(t1), kind="state")
    merged = wh.merge_version("dim_order", reusable(source.select(*DIM_ORDER_COLUMNS), "source"), run2, "order_id")
    wh.publish(["dim_order"], run2, runs.naive_utc(t2), kind="state")
    return merged


def upsert_fact_order_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the fact with the events kept from the newest file."""
    inp = Inputs(spark, source_dir)
    f = _greatest_file(inp)
    t1, t2 = _times(inp)
    before = orders.events(stage_changes(inp.landed.where(F.col("source_file") != F.lit(f))))
    target = orders.fact_order_change(before, t1)
    source = orders.fact_order_change(inp.events.where(F.col("source_file") == F.lit(f)), t2)
    wh = Warehouse(spark, fresh_dir(spark, "upsert-fact"))
    run1, run2 = new_id(), new_id()
    n_parts = wh.parts_for(inp.landed.count())
    wh.write_version("fact_order_change", target.select(*FACT_COLUMNS), run1, "tx_seq", n_parts)
    wh.publish(["fact_order_change"], run1, runs.naive_utc(t1), kind="state")
    merged = wh.merge_version("fact_order_change", reusable(source.select(*FACT_COLUMNS), "source"), run2, "tx_seq")
    wh.publish(["fact_order_change"], run2, runs.naive_utc(t2), kind="state")
    return merged


def export_published_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the published tables, the summary and recent audit rows as JSON Lines; rows per export.

    The audit log is exported as the folder holds it, without the rows of this build.
    """
    inp = Inputs(spark, source_dir)
    wh = _warehouse(spark, source_dir, "export")
    _completed(runs.build(wh, inp.run_time, upsert=False))
    out = fresh_dir(spark, "export")
    counts = export.export_all(wh, out, inp.audit)
    names = [*PUBLISHED_TABLES, "summary", "audit"]
    return spark.createDataFrame([(n, int(counts[n])) for n in names], "export_name string, row_count bigint")
