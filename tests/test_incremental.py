"""A load writes and checks only what it touches, and still equals a rebuild."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests import scenario as sc
from tests.compare import spark_rows
from tidemark.plans import warehouse as runs
from tidemark.sources.store import BaseTables, Warehouse, neighbours
from tidemark.sources.tables import stage_changes

T = datetime(2026, 6, 10, tzinfo=timezone.utc)


def test_only_parts_with_changed_keys_are_written(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), rows_per_part=1024)
    rows = spark.range(100 * 1024).select(F.col("id").alias("order_id"), F.lit(0).alias("v"))
    wh.write_version("t", rows, "first", "order_id", wh.parts_for(100 * 1024))
    wh.publish(["t"], "first", datetime(2026, 1, 1), kind="state")
    changed = spark.range(5000, 5400).select(F.col("id").alias("order_id"), F.lit(1).alias("v"))
    gone = spark.createDataFrame([(5500,)], "order_id long")
    merged = wh.merge_version("t", changed, "second", "order_id", gone)
    assert merged.count() == wh.written["t"] == 100 * 1024 - 1
    assert merged.where("v = 1").count() == 400 and merged.select("order_id").distinct().count() == 100 * 1024 - 1
    written = spark.read.parquet(str(tmp_path / "wh/versions/t/second")).count()
    assert 1024 <= written < 0.06 * 100 * 1024
    wh.publish(["t"], "second", datetime(2026, 1, 2), kind="state")
    again = Warehouse(spark, str(tmp_path / "wh"), rows_per_part=1024)
    assert spark_rows(again.table("t")) == spark_rows(merged)


def test_neighbours_share_a_part_however_far_apart_keys_lie(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.range(100 * 1024).select((F.col("id") * 1_000_003).alias("k"), F.lit(0).alias("v"))
    wh.write_version("t", rows, "first", "k", 50, neighbours(rows, "k")["k"])
    wh.publish(["t"], "first", datetime(2026, 1, 1), kind="state")
    again = Warehouse(spark, str(tmp_path / "wh"))
    again.table("t")
    merged = again.merge_version("t", rows.where(f"k between {5000 * 1_000_003} and {5399 * 1_000_003}").withColumn("v", F.lit(1)), "second", "k")
    assert merged.where("v = 1").count() == 400 and merged.select("k").distinct().count() == 100 * 1024
    assert spark.read.parquet(str(tmp_path / "wh/versions/t/second")).count() < 0.5 * 100 * 1024


def test_a_build_does_not_move_stored_rows_again(spark, tmp_path, monkeypatch):
    moved = set()
    write = Warehouse._write_parts

    def record(self, name, df, *args):
        if args[-1] is not True:
            moved.add(name)
        return write(self, name, df, *args)

    monkeypatch.setattr(Warehouse, "_write_parts", record)
    runs.build(Warehouse(spark, str(tmp_path / "wh"), BaseTables(landing=sc.landing_df(spark), manifest=sc.manifest_df(spark)), rows_per_part=5), T)
    assert moved == {"current", "dim_customer"}


def test_events_that_a_redelivery_leaves_alone_are_not_written(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), BaseTables(landing=sc.landing_df(spark), manifest=sc.manifest_df(spark)), rows_per_part=5)
    runs.build(wh, T)
    first = wh.landed().agg(F.min("source_file")).first()[0]
    copies = wh.landed().where(F.col("source_file") == first).withColumn("source_file", F.lit("changes_99"))
    runs.apply_file_rows(wh, copies, ["changes_99"], T + timedelta(hours=1), "again")
    for table in ("events", "current", "dim_order", "fact_order_change"):
        assert not (tmp_path / "wh/versions" / table / "again").exists()


def test_tables_without_rows_and_grown_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), rows_per_part=100)
    wh.write_version("t", spark.createDataFrame([], "k long, v int"), "a", "k", 7)
    wh.publish(["t"], "a", datetime(2026, 1, 1), kind="state")
    assert wh.table("t").count() == 0 and wh.table("t").columns == ["k", "v"]
    for run, low in (("b", 0), ("c", 5000)):
        wh.merge_version("t", spark.range(low, low + 5000).selectExpr("id as k", "1 as v"), run, "k")
        wh.publish(["t"], run, datetime(2026, 1, 2), kind="state")
    assert wh.table("t").selectExpr("sum(k)").first()[0] == sum(range(10_000))
    assert wh._layouts["t", "c"].n_parts == 50


# Made-up faults: NULL and unknown ops, unknown statuses, missing ids, and a file whose earlier name takes events away.
FAULTY = {
    "changes_07": [("X", 1001, 501, "paid", 31), (None, 1002, None, "refunded", 32), ("D", None, 502, None, 33), ("U", 1003, 503, "paid", None)],
    "changes_08": [("U", 1001, 501, "on_hold", 31), ("U", 1002, 502, "paid", 34), ("I", 1020, 599, "paid", 35)],
    "changes_00": [("U", 1004, 504, "paid", 32), ("I", 1021, 501, "paid", 35), ("U", None, None, "refunded", 36)],
}
