"""Each read-only job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir
from tidemark.plans import analytics as a
from tidemark.plans import jobs as j
from tidemark.plans import reference_sql as sql

PAIRS = {
    "stage_changes": (a.stage_changes, sql.STAGE_CHANGES_SQL),
    "order_surrogate_keys": (a.order_surrogate_keys, sql.ORDER_SURROGATE_KEYS_SQL),
    "dedupe_changes": (a.dedupe_changes, sql.DEDUPE_CHANGES_SQL),
    "latest_per_order": (a.latest_per_order, sql.LATEST_PER_ORDER_SQL),
    "sticky_delete_flags": (a.sticky_delete_flags, sql.STICKY_DELETE_FLAGS_SQL),
    "apply_cdc": (a.apply_cdc, sql.APPLY_CDC_SQL),
    "order_current": (a.order_current, sql.ORDER_CURRENT_SQL),
    "dim_order": (a.dim_order, sql.DIM_ORDER_SQL),
    "dim_customer": (a.dim_customer, sql.DIM_CUSTOMER_SQL),
    "fact_order_change": (a.fact_order_change, sql.FACT_ORDER_CHANGE_SQL),
    "open_orders": (a.open_orders, sql.OPEN_ORDERS_SQL),
    "check_accepted_values": (a.check_accepted_values, sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (a.check_relationships, sql.CHECK_RELATIONSHIPS_SQL),
    "check_no_deleted_open": (a.check_no_deleted_open, sql.CHECK_NO_DELETED_OPEN_SQL),
    "check_no_resurrection": (a.check_no_resurrection, sql.CHECK_NO_RESURRECTION_SQL),
    "check_counts_per_batch": (a.check_counts_per_batch, sql.CHECK_COUNTS_PER_BATCH_SQL),
    "conflicting_redeliveries": (a.conflicting_redeliveries, sql.CONFLICTING_REDELIVERIES_SQL),
    "same_file_duplicates": (a.same_file_duplicates, sql.SAME_FILE_DUPLICATES_SQL),
    "late_arrivals": (a.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "batch_cutoffs": (a.batch_cutoffs, sql.BATCH_CUTOFFS_SQL),
    "state_as_of_batches": (a.state_as_of_batches, sql.STATE_AS_OF_BATCHES_SQL),
    "as_of_counts_per_batch": (a.as_of_counts_per_batch, sql.AS_OF_COUNTS_PER_BATCH_SQL),
    "snapshot_changes_between_batches": (a.snapshot_changes_between_batches, sql.SNAPSHOT_CHANGES_BETWEEN_BATCHES_SQL),
    "state_as_of_sequence": (a.state_as_of_sequence, sql.STATE_AS_OF_SEQUENCE_SQL),
    "redelivered_changes": (a.redelivered_changes, sql.REDELIVERED_CHANGES_SQL),
    "first_deliveries": (a.first_deliveries, sql.FIRST_DELIVERIES_SQL),
    "touched_by_last_batch": (a.touched_by_last_batch, sql.TOUCHED_BY_LAST_BATCH_SQL),
    "change_timeline": (a.change_timeline, sql.CHANGE_TIMELINE_SQL),
    "events_after_delete": (a.events_after_delete, sql.EVENTS_AFTER_DELETE_SQL),
    "noop_updates": (a.noop_updates, sql.NOOP_UPDATES_SQL),
    "orders_with_customer_changes": (a.orders_with_customer_changes, sql.ORDERS_WITH_CUSTOMER_CHANGES_SQL),
    "manifest_gaps": (a.manifest_gaps, sql.MANIFEST_GAPS_SQL),
    "batch_op_counts": (a.batch_op_counts, sql.BATCH_OP_COUNTS_SQL),
    "cdc_summary": (a.cdc_summary, sql.CDC_SUMMARY_SQL),
    "batch_deltas": (a.batch_deltas, sql.BATCH_DELTAS_SQL),
    "batch_history": (a.batch_history, sql.BATCH_HISTORY_SQL),
    "sample_fact_rows": (a.sample_fact_rows, sql.SAMPLE_FACT_ROWS_SQL),
    "recent_audit": (a.recent_audit, sql.RECENT_AUDIT_SQL),
    "pending_batches": (a.pending_batches, sql.PENDING_BATCHES_SQL),
    "recover_interrupted_load": (j.recover_interrupted_load, sql.RECOVER_INTERRUPTED_LOAD_SQL),
    "full_refresh": (j.full_refresh, sql.FULL_REFRESH_SQL),
    "clock_skew_events": (a.clock_skew_events, sql.CLOCK_SKEW_EVENTS_SQL),
    "status_transitions": (a.status_transitions, sql.STATUS_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, scale):
    fn, query = PAIRS[name]
    folder = data_dir(scale)
    got, want = spark_rows(fn(spark, folder)), duck_rows(query, folder)
    assert got == want, diff(got, want)


def test_approximations_within_bounds(spark):
    folder = data_dir("odd")
    exact = {r["batch"]: r["distinct_orders"] for r in duck_rows_dicts(sql.APPROX_DISTINCT_ORDERS_PER_BATCH_SQL, folder)}
    for r in a.approx_distinct_orders_per_batch(spark, folder).collect():
        e = exact[r["batch"]]
        assert r["distinct_orders"] == e if e <= 1000 else abs(r["distinct_orders"] - e) <= 0.05 * e
    want = a.cdc_summary(spark, folder).first().asDict()
    got = a.approx_cdc_summary(spark, folder).first().asDict()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.02 * max(v, 1), k


def duck_rows_dicts(query, folder):
    import duckdb

    con = duckdb.connect()
    con.sql(f"CREATE VIEW order_change_log AS SELECT * FROM read_parquet('{folder}/order_change_log.parquet')")
    con.sql(f"CREATE VIEW loaded_files AS SELECT * FROM read_parquet('{folder}/loaded_files.parquet')")
    rel = con.sql(query)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]
