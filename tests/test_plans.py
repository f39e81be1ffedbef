"""Physical plans stay on the JVM, never compare all pairs and read only the columns they use."""

import re

import pytest

from tests.conftest import data_dir
from tidemark.plans import analytics as a


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


HEAVY = [
    a.dedupe_changes, a.order_current, a.sticky_delete_flags, a.state_as_of_batches, a.as_of_counts_per_batch,
    a.snapshot_changes_between_batches, a.change_timeline, a.noop_updates, a.batch_history, a.cdc_summary,
    a.approx_cdc_summary, a.late_arrivals, a.conflicting_redeliveries, a.type_landing, a.run_data_checks,
]


@pytest.mark.parametrize("job", HEAVY, ids=lambda f: f.__name__)
def test_no_python_udf_or_all_pairs(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_windows_over_the_log_are_partitioned(spark):
    for job in (a.change_timeline, a.noop_updates, a.state_as_of_batches):
        plan = plan_of(job(spark, data_dir("sf0.001")))
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert spec.strip(), plan


def test_scan_reads_only_used_columns(spark):
    plan = plan_of(a.check_counts_per_batch(spark, data_dir("sf0.001")))
    schema = re.search(r"order_change_log.*?ReadSchema: struct<([^>]*)>", plan, re.S).group(1)
    assert "amount" not in schema and "changed_at" not in schema and "row_num" not in schema
    plan = plan_of(a.batch_cutoffs(spark, data_dir("sf0.001")))
    schema = re.search(r"order_change_log.*?ReadSchema: struct<([^>]*)>", plan, re.S).group(1)
    assert "amount" not in schema and "status" not in schema
