"""The input tables of one job, read from a folder of Parquet tables."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import orders
from tidemark.operators.dedupe import flag_deliveries
from tidemark.session import reusable
from tidemark.sources.tables import landed_log, read_table, stage_changes

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class Inputs:
    """Lazily read tables of a source folder and the relations derived from them.

    The folder holds ``order_change_log``, ``loaded_files``, ``metadata_audit`` and
    ``incoming_lines`` as Parquet. Each relation is defined once per job, so a job that
    uses the events twice plans them from one definition.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def change_log(self) -> DataFrame:
        return self.table("order_change_log")

    @cached_property
    def manifest(self) -> DataFrame:
        return self.table("loaded_files")

    @cached_property
    def audit(self) -> DataFrame:
        return self.table("metadata_audit")

    @cached_property
    def incoming(self) -> DataFrame:
        return self.table("incoming_lines")

    @cached_property
    def landed(self) -> DataFrame:
        return landed_log(self.change_log, self.manifest)

    @cached_property
    def stage(self) -> DataFrame:
        return stage_changes(self.landed)

    @cached_property
    def events(self) -> DataFrame:
        return orders.events(self.stage)

    def events_of(self, *cols: str) -> DataFrame:
        """The events with only some payload columns.

        The kept copy depends only on (file, row), so deduplicating a narrow projection
        gives the same events while the scan reads, and the shuffle moves, only these.
        """
        keep = ["source_file", "row_num", "tx_seq", *[c for c in cols if c not in ("source_file", "row_num", "tx_seq")]]
        return orders.events(self.landed.select(*keep))

    @cached_property
    def kept_events(self) -> DataFrame:
        """The events, written once for jobs that read them several times."""
        return reusable(self.events)

    @cached_property
    def flagged(self) -> DataFrame:
        return flag_deliveries(self.landed)

    @cached_property
    def current(self) -> DataFrame:
        return orders.order_current(self.events)

    @cached_property
    def run_time(self) -> datetime:
        """Time of the latest recorded load, in UTC: the build that follows it runs then."""
        latest = self.manifest.agg(F.max("loaded_at")).first()[0]
        return EPOCH if latest is None else latest.replace(tzinfo=timezone.utc)

    def build(self, run_ts: datetime | None = None) -> orders.OrderBuild:
        """All relations of a build; events and current state are written once and reused."""
        run_ts = run_ts or self.run_time
        ev = self.kept_events
        cur = reusable(orders.order_current(ev))
        dim = orders.dim_order(cur, run_ts)
        return orders.OrderBuild(
            stage=self.stage, events=ev, current=cur, dim_order=dim,
            dim_customer=orders.dim_customer(ev, run_ts), fact=orders.fact_order_change(ev, run_ts),
            open=orders.open_orders(dim),
        )
