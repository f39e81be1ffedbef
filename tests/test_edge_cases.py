"""One case per rule the scenario does not exercise. Rows are made up for the tests."""

from datetime import datetime, timedelta
from decimal import Decimal

from tidemark.operators import apply as apply_ops
from tidemark.operators import asof
from tidemark.operators.dedupe import conflicting_redeliveries, dedupe_changes, same_file_duplicates
from tidemark.operators.upsert import upsert_by_key
from tidemark.plans import orders
from tidemark.schemas import LANDING_SCHEMA, PAYLOAD_COLUMNS

T0 = datetime(2026, 6, 1)


def rows(spark, data):
    """data: (file, row, op, order, customer, status, amount, minute, seq)"""
    out = [
        (f, r, op, o, c, s, None if a is None else Decimal(a), None if m is None else T0 + timedelta(minutes=m), q)
        for f, r, op, o, c, s, a, m, q in data
    ]
    return spark.createDataFrame(out, LANDING_SCHEMA)


def current_of(spark, data):
    ev = dedupe_changes(rows(spark, data))
    return {r["order_id"]: r for r in orders.order_current(ev).collect()}


def test_two_deletes_earliest_time_wins(spark):
    cur = current_of(spark, [
        ("f1", 1, "I", 1, 9, "pending", "1.00", 0, 1),
        ("f1", 2, "D", 1, 9, "pending", "1.00", 30, 2),
        ("f2", 1, "D", 1, 9, "pending", "1.00", 10, 3),
    ])
    assert cur[1]["is_deleted"] and cur[1]["deleted_at"] == T0 + timedelta(minutes=10)
    assert cur[1]["latest_tx_seq"] == 3


def test_conflicting_redelivery_first_copy_stands(spark):
    data = [
        ("f1", 1, "I", 1, 9, "pending", "1.00", 0, 1),
        ("f2", 1, "D", 2, 9, "paid", "5.00", 0, 1),
    ]
    ev = dedupe_changes(rows(spark, data)).collect()
    assert len(ev) == 1 and ev[0]["order_id"] == 1 and ev[0]["op"] == "I"
    conf = conflicting_redeliveries(rows(spark, data), PAYLOAD_COLUMNS).first()
    assert conf["versions"] == 2 and conf["kept_file"] == "f1"
    assert conf["differing_columns"] == "op,order_id,status,amount"


def test_file_names_compare_as_text(spark):
    ev = dedupe_changes(rows(spark, [
        ("changes_9", 1, "I", 1, 9, "pending", "1.00", 0, 1),
        ("changes_10", 1, "I", 1, 9, "paid", "1.00", 0, 1),
    ])).first()
    assert ev["source_file"] == "changes_10"


def test_late_low_sequence_rewrites_earlier_snapshots(spark):
    data = [
        ("f1", 1, "I", 1, 9, "pending", "1.00", 0, 10),
        ("f2", 1, "U", 1, 9, "paid", "1.00", 1, 20),
        ("f3", 1, "I", 2, 9, "pending", "2.00", 2, 5),
    ]
    ev = dedupe_changes(rows(spark, data))
    snap = {(r["batch"], r["order_id"]) for r in asof.state_as_of_batches(ev).collect()}
    # f3's cut-off (5) is below f1's: its snapshot holds only order 2; f1 now sees order 2 too.
    assert ("f1", 2) in snap and ("f3", 2) in snap and ("f3", 1) not in snap
    assert current_of(spark, data)[1]["status"] == "paid"


def test_update_without_insert_and_insert_after_delete(spark):
    cur = current_of(spark, [
        ("f1", 1, "U", 1, 9, "paid", "3.00", 0, 1),
        ("f1", 2, "I", 2, 9, "pending", "1.00", 0, 2),
        ("f1", 3, "D", 2, 9, "pending", "1.00", 1, 3),
        ("f2", 1, "I", 2, 8, "pending", "7.00", 2, 4),
    ])
    assert cur[1]["status"] == "paid" and not cur[1]["is_deleted"]
    assert cur[2]["is_deleted"] and cur[2]["amount"] == Decimal("7.00") and cur[2]["customer_id"] == 8


def test_upsert_keeps_rows_missing_from_source(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, "c"), (3, "d")], "k bigint, v string")
    got = sorted(tuple(r) for r in upsert_by_key(target, source, "k").collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    again = upsert_by_key(upsert_by_key(target, source, "k"), source, "k")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_order_moving_customer_keeps_both_customers(spark):
    ev = dedupe_changes(rows(spark, [
        ("f1", 1, "I", 1, 501, "pending", "1.00", 0, 1),
        ("f2", 1, "U", 1, 502, "paid", "1.00", 1, 2),
    ]))
    custs = {r["customer_id"] for r in orders.dim_customer(ev, datetime(2026, 6, 2)).collect()}
    assert custs == {501, 502}


def test_latest_and_sticky_forms_agree(spark):
    data = [
        ("f1", 1, "I", 1, 9, "pending", "1.00", 0, 1),
        ("f1", 2, "D", 1, 9, "pending", "1.00", 5, 2),
        ("f2", 1, "U", 1, 9, "paid", "2.00", 3, 3),
        ("f2", 2, "I", None, 9, "paid", "2.00", 3, 4),
    ]
    ev = dedupe_changes(rows(spark, data))
    applied = {r["order_id"]: r for r in apply_ops.apply_cdc(ev, "order_id").collect()}
    latest = {r["order_id"]: r for r in apply_ops.latest_per_key(ev, "order_id").collect()}
    sticky = apply_ops.sticky_delete(ev, "order_id").collect()
    assert applied[1]["tx_seq"] == latest[1]["tx_seq"] == 3
    assert None in applied and not applied[None]["is_deleted"]
    assert all(r["is_deleted"] for r in sticky if r["order_id"] == 1)
