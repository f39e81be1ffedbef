"""Small cases with results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import asof, timeline
from tidemark.plans import jobs
from tidemark.session import fresh_dir
from tidemark.sources.store import open_warehouse

EVENTS = "source_file string, order_id long, op string, tx_seq long"


def counts(spark, rows):
    found = asof.as_of_counts(spark.createDataFrame(rows, EVENTS)).orderBy("batch").collect()
    return [tuple(r) for r in found]


@pytest.mark.parametrize("blocks", [1024, 2, 1])
def test_counts_carry_over_batches_of_updates(spark, monkeypatch, blocks):
    monkeypatch.setattr(asof, "BLOCKS", blocks)
    base = 2**60
    rows = [("f1", 1, "I", base + 1), ("f2", 1, "U", base + 2), ("f3", 1, "D", base + 3), ("f4", 2, "I", base + 4), ("f5", 2, "U", base + 5)]
    assert counts(spark, rows) == [("f1", 1, 0, 1), ("f2", 1, 0, 1), ("f3", 1, 1, 0), ("f4", 2, 1, 1), ("f5", 2, 1, 1)]


def test_counts_of_more_batches_than_blocks(spark):
    files = spark.range(3000).selectExpr("format_string('f%05d', id) source_file", "id order_id", "'I' op", "2 * id tx_seq")
    found = asof.as_of_counts(files).orderBy("batch").collect()
    assert [r["orders"] for r in found] == list(range(1, 3001))


def test_no_batches_have_no_counts_and_no_changes(spark):
    assert counts(spark, []) == []
    none = spark.createDataFrame([], f"{EVENTS}, status string, amount decimal(10,2)")
    assert asof.snapshot_changes(none).collect() == [] and asof.state_as_of_batches(none).collect() == []


def test_snapshot_changes_where_a_cutoff_goes_back(spark):
    rows = [("f1", 1, "I", 1, "new"), ("f1", 2, "I", 9, "new"), ("f2", 1, "U", 5, "paid"), ("f3", 2, "D", 10, None), ("f4", 1, "U", 12, "paid")]
    events = spark.createDataFrame(rows, f"{EVENTS}, status string")
    found = asof.snapshot_changes(events, values=("status",)).orderBy("batch", "order_id").collect()
    assert [tuple(r) for r in found] == [
        ("f1", 1, "new", "paid", False), ("f1", 2, "new", "new", False),
        ("f2", 2, "gone", None, None),
        ("f3", 2, "new", None, True),
    ]


def test_reopened_warehouse_has_the_last_version(spark):
    root = fresh_dir(spark, "reopen")
    for day, rows in ((9, 1), (2, 5)):  # the second run carries an earlier time
        warehouse = open_warehouse(spark, root)
        warehouse.write_version("events", spark.range(rows), f"run{day}")
        warehouse.publish(["events"], f"run{day}", datetime(2026, 1, day), kind="state")
    assert open_warehouse(spark, root).table("events").count() == 5


def test_missing_landing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, fresh_dir(spark, "none"), f"file:{tmp_path}")
    spark.createDataFrame([("f1", 1)], "source_file string, row_num long").write.parquet(f"{tmp_path}/order_change_log.parquet")
    assert open_warehouse(spark, fresh_dir(spark, "some"), f"file:{tmp_path}").base.landing.count() == 1


@pytest.fixture
def plain_joins(spark):
    """No broadcasts and no merging of small partitions, as with large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_history_of_a_hot_order_is_spread(spark, plain_joins):
    op = F.when(F.col("id") == 10, "D").otherwise("U")
    events = spark.range(1, 2001).select(F.lit(7).alias("order_id"), F.col("id").alias("tx_seq"), op.alias("op"), F.lit("paid").alias("status"))
    current = spark.createDataFrame([(7, True)], "order_id int, is_deleted boolean")
    after = timeline.events_after_delete(events, cols=["status"])
    history = timeline.change_timeline(events, current, cols=["status"], current_cols=["is_deleted"])
    for found, rows in ((after, 1990), (history, 2000)):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and max(sizes) < rows / 2
    row = history.where("tx_seq = 11").first()
    assert (row["seq_in_order"], row["after_delete"], row["current_is_deleted"]) == (11, True, True)


def test_first_events_differ_from_moves_out_of_null(spark):
    rows = [("f1", 1, 1, None), ("f1", 1, 2, "paid"), ("f1", 2, 3, "paid")]
    found = timeline.status_transitions(spark.createDataFrame(rows, "source_file string, order_id long, tx_seq long, status string"))
    assert {tuple(r) for r in found.collect()} == {
        ("f1", True, None, None, 1), ("f1", False, None, "paid", 1), ("f1", True, None, "paid", 1)
    }


def test_exported_audit_is_the_given_log(spark):
    given = spark.read.parquet(f"{data_dir('sf0.001')}/metadata_audit.parquet").count()
    exported = {r["export_name"]: r["row_count"] for r in jobs.export_published_tables(spark, data_dir("sf0.001")).collect()}
    assert exported["audit"] == min(200, given)


def test_audit_rows_keep_the_run_time(spark):
    at = datetime(2026, 1, 2, 3, 4, 5, 678900)
    rows = jobs.audit_row_counts(spark, data_dir("sf0.001"), "run-1", at).collect()
    assert len(rows) == 5 and {r["loaded_at"] for r in rows} == {at}
