"""Incremental loads equal a rebuild; reruns, resets, audits and recovery behave."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests import scenario as sc
from tests.compare import spark_rows
from tidemark.plans import warehouse as runs
from tidemark.schemas import CURRENT_COLUMNS
from tidemark.sources.store import BaseTables, Warehouse

T = datetime(2026, 6, 10, tzinfo=timezone.utc)


def fresh(spark, tmp_path, name, base=None):
    return Warehouse(spark, str(tmp_path / name), base)


def without_time(df):
    return spark_rows(df.drop("run_timestamp"))


def test_incremental_equals_rebuild_in_any_order(spark, tmp_path):
    landing = sc.landing_df(spark)
    # Load file 3 last: its earlier name displaces the stored copy of event 12 from file 6.
    order = ["changes_01", "changes_02", "changes_04", "changes_05", "changes_06", "changes_03"]
    inc = fresh(spark, tmp_path, "inc")
    for i, f in enumerate(order):
        r = runs.apply_file_rows(inc, landing.where(F.col("source_file") == f), [f], T + timedelta(minutes=i))
        assert r.status == "published", r.checks
    full = fresh(spark, tmp_path, "full", BaseTables(landing=landing, manifest=sc.manifest_df(spark)))
    assert runs.build(full, T, upsert=False).status == "published"
    for name in ["events", "current", "fact_order_change", "dim_customer", "dim_order"]:
        assert without_time(inc.table(name)) == without_time(full.table(name)), name
    assert inc.table("fact_order_change").where("tx_seq = 12").first()["source_file"] == "changes_03"
    assert {r["source_file"] for r in inc.manifest().collect()} == set(sc.FILES)


def test_rerun_and_reset(spark, tmp_path):
    base = BaseTables(landing=sc.landing_df(spark), manifest=sc.manifest_df(spark))
    wh = fresh(spark, tmp_path, "wh", base)
    first = runs.build(wh, T)
    second = runs.build(wh, T + timedelta(hours=1))
    assert first.status == second.status == "published"
    assert without_time(first.table("dim_order")) == without_time(second.table("dim_order"))
    audit_before = wh.audit().count()
    assert audit_before == 10
    result = runs.reset(wh, T + timedelta(hours=2))
    assert result.status == "published"
    assert wh.manifest().count() == 0 and wh.landed().count() == 0
    assert wh.table("dim_order").count() == 0 and wh.table("dim_order").columns == second.table("dim_order").columns
    zero = wh.audit().where(F.col("invocation_id") == result.run_id).collect()
    assert len(zero) == 5 and all(r["row_count"] == 0 for r in zero)


def test_audit_once_per_run_id(spark, tmp_path):
    wh = fresh(spark, tmp_path, "audit")
    rows = runs.audit_rows(wh, dict.fromkeys(["dim_order", "dim_customer", "fact_order_change",
                                              "dm_open_orders", "dm_order_as_of"], 3), "run-1", T)
    assert runs.append_audit_once(wh, rows, "run-1")
    assert not runs.append_audit_once(wh, rows, "run-1")
    assert wh.audit().count() == 5


def test_failed_checks_block_publication(spark, tmp_path):
    # Made-up bad row: an op outside I, U, D.
    bad = spark.createDataFrame(
        [("changes_07", 1, "X", 1011, 501, "paid", None, None, 31)], sc.landing_df(spark).schema
    )
    base = BaseTables(landing=sc.landing_df(spark), manifest=sc.manifest_df(spark))
    wh = fresh(spark, tmp_path, "fail", base)
    assert runs.build(wh, T).status == "published"
    good = wh.published("dim_order").count()
    result = runs.apply_file_rows(wh, bad, ["changes_07"], T + timedelta(hours=1))
    assert result.status == "failed"
    assert wh.published("dim_order").count() == good
    assert wh.table("dim_order").count() == good + 1
    stored = wh.spark.read.parquet(wh.failures_path(result.run_id))
    assert stored.where("test = 'accepted_values'").count() >= 1


def test_load_next_rejects_and_skips(spark, tmp_path):
    queue = spark.createDataFrame([
        ("changes_07.csv", 1, "op,order_id,customer_id,status,amount,changed_at,tx_seq"),
        ("changes_07.csv", 2, "U,1001,501,paid,100.00,2026-06-01T01:00:00Z,40"),
        ("changes_08.csv", 1, "op,order_id,customer_id,status,amount,changed_at,tx_seq"),
        ("changes_08.csv", 2, "U,1001,501,paid,1O0.00,2026-06-01T01:00:00Z,41"),
    ], "file_name string, line_no bigint, line string")
    base = BaseTables(landing=sc.landing_df(spark), manifest=sc.manifest_df(spark))
    wh = fresh(spark, tmp_path, "next", base)
    runs.build(wh, T)
    r1 = runs.load_next(wh, queue, T + timedelta(hours=1))
    assert r1.status == "published" and r1.files == ["changes_07"]
    assert wh.table("dim_order").where("order_id = 1001").first()["latest_tx_seq"] == 40
    r2 = runs.load_next(wh, queue, T + timedelta(hours=2))
    assert r2.status == "rejected" and r2.files == ["changes_08"]
    r3 = runs.load_next(wh, queue, T + timedelta(hours=3))
    assert r3.status == "rejected"
    assert wh.manifest().count() == 7


def test_recovery_discards_unrecorded_rows(spark, tmp_path):
    landing = sc.landing_df(spark)
    manifest = sc.manifest_df(spark, ["changes_01", "changes_02"])
    wh = fresh(spark, tmp_path, "recover", BaseTables(landing=landing, manifest=manifest))
    before = spark_rows(wh.landed())
    stray = wh.landing_rows().join(wh.manifest().select("source_file"), "source_file", "left_anti")
    found = stray.groupBy("source_file", "load_id").count().collect()
    wh.discard(spark.createDataFrame([(r["source_file"], r["load_id"]) for r in found],
                                     "source_file string, load_id string"))
    assert spark_rows(wh.landed()) == before
    assert wh.landing_rows().join(wh.manifest().select("source_file"), "source_file", "left_anti").count() == 0
    assert set(CURRENT_COLUMNS) <= set(runs.build(wh, T).table("current").columns)
