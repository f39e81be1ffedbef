"""What a task of the dedupe holds does not grow with the files it reads."""

import pytest
from pyspark.sql import functions as F

from tests import scenario as sc
from tidemark.operators.dedupe import dedupe_changes, flag_deliveries


@pytest.mark.parametrize("step", [dedupe_changes, flag_deliveries])
def test_rows_are_dealt_by_sequence_before_they_are_sorted(spark, tmp_path, capsys, step):
    sc.landing_df(spark).write.parquet(str(tmp_path / "log"))
    step(spark.read.parquet(str(tmp_path / "log"))).explain()
    plan = capsys.readouterr().out.splitlines()
    # Plans are printed from the result down to the scans: no scan is sorted or aggregated before a shuffle or join.
    for scan in (n for n, line in enumerate(plan) if "FileScan" in line):
        above = max(n for n, line in enumerate(plan[:scan]) if "Exchange" in line or "Join" in line)
        assert not any("Aggregate" in line or "- Sort " in line for line in plan[above:scan])


@pytest.mark.parametrize("by_part", [False, True])
def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch, by_part):
    monkeypatch.setattr("tidemark.session.ROWS_PER_TASK", 20, raising=False)
    log = spark.range(1200).select(F.col("id").alias("tx_seq"), F.lit("a").alias("source_file"), F.col("id").alias("row_num"))
    in_task = dedupe_changes(log, part=F.pmod("tx_seq", F.lit(400)) if by_part else None).select("tx_seq", F.spark_partition_id().alias("task")).groupBy("task").count()
    assert max(r["count"] for r in in_task.collect()) <= 60
