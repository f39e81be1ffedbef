"""The six-file scenario: keys, final state, per-file counts and snapshots."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests import scenario as sc
from tidemark.functions.keys import surrogate_key
from tidemark.operators import asof
from tidemark.plans import orders
from tidemark.sources.tables import landed_log

RUN_TS = datetime(2026, 6, 2, tzinfo=timezone.utc)


def build(spark, files=None):
    landed = landed_log(sc.landing_df(spark, files), sc.manifest_df(spark, files))
    return landed, orders.build_relations(landed, RUN_TS)


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(k,) for k in [*sc.ORDER_KEYS, *sc.CUSTOMER_KEYS]] + [(None,)], "id bigint")
    got = {r["id"]: int(r["k"]) for r in df.select("id", surrogate_key("id").alias("k")).collect()}
    for k, v in {**sc.ORDER_KEYS, **sc.CUSTOMER_KEYS}.items():
        assert got[k] == v
    assert got[None] == sc.NULL_KEY
    empty = spark.createDataFrame([("",)], "s string").select(surrogate_key("s")).first()[0]
    assert int(empty) == sc.NULL_KEY


def test_final_state(spark):
    _, b = build(spark)
    dim = {r["order_id"]: r for r in b.dim_order.collect()}
    assert set(dim) == set(sc.FINAL)
    for oid, (status, amount, seq, deleted, del_min) in sc.FINAL.items():
        r = dim[oid]
        assert (r["status"], r["amount"], r["latest_tx_seq"], r["is_deleted"]) == (status, Decimal(amount), seq, deleted)
        assert int(r["order_key"]) == sc.ORDER_KEYS[oid]
        assert int(r["customer_key"]) == sc.CUSTOMER_KEYS[r["customer_id"]]
        expected_del = None if del_min is None else sc.START + timedelta(minutes=del_min)
        assert r["deleted_at"] == expected_del
        assert r["changed_at"] == sc.START + timedelta(minutes=seq)
    assert sorted(r["order_id"] for r in b.open.collect()) == [1001, 1004, 1007, 1008, 1010]
    cust = {r["customer_id"]: int(r["customer_key"]) for r in b.dim_customer.collect()}
    assert cust == sc.CUSTOMER_KEYS


def test_fact_keeps_first_file(spark):
    _, b = build(spark)
    fact = {r["tx_seq"]: r["source_file"] for r in b.fact.collect()}
    assert len(fact) == 30
    assert fact[7] == "changes_02" and fact[12] == "changes_03"


def test_counts_after_each_load(spark):
    files = list(sc.FILES)
    for i, expected in enumerate(sc.COUNTS_AFTER, start=1):
        landed, b = build(spark, files[:i])
        asof_rows = orders.order_as_of(b.fact).count()
        got = (b.dim_order.count(), b.dim_customer.count(), b.fact.count(), b.open.count(), asof_rows)
        assert got == expected, (i, got)


def test_status_as_of_each_batch(spark):
    _, b = build(spark)
    snap = {(r["batch"], r["order_id"]): (r["status"], r["is_deleted"]) for r in orders.order_as_of(b.fact).collect()}
    assert snap[("changes_01", 1001)] == ("paid", False)
    assert snap[("changes_02", 1003)] == ("cancelled", True)
    assert snap[("changes_04", 1003)] == ("paid", True)
    assert snap[("changes_05", 1009)] == ("shipped", False)
    assert snap[("changes_06", 1009)] == ("shipped", True)
    assert ("changes_03", 1008) not in snap
    counts = {r["batch"]: r["orders"] for r in asof.as_of_counts(b.fact).collect()}
    assert [counts[f] for f in sc.FILES] == [4, 5, 7, 8, 10, 10]
    assert sum(counts.values()) == 44
