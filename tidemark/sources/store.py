"""Warehouse storage on plain Parquet folders, append-only.

Parquet has no upsert and a table cannot be overwritten while it is read, so every write
goes to a new folder and a version becomes current by appending a row to a catalog. The
catalog keeps two pointers per table: ``state``, the newest completed run, which the next
incremental load builds on, and ``published``, the newest run whose checks all passed,
which readers and reports use. A run that stops part-way moves neither pointer and can be
retried; nothing is ever deleted or overwritten.

The rows of a keyed table are dealt to parts by a hash of their key's neighbourhood. A load
writes only the parts that hold a changed key; its version takes the others from earlier runs.

Layout below ``root``::

    landing/source_file=<stem>/load_id=<id>/   landed change rows, one folder per load
    manifest/                                  (source_file, load_order, loaded_at, load_id, epoch)
    audit/                                     row-count audit log
    versions/<table>/<run_id>/part=<n>/        the parts that a run wrote
    catalog/                                   (table_name, run_id, epoch, published_at, kind, version, layout)
    epochs/                                    (epoch, started_at): a reset starts a new epoch
    discarded/                                 (source_file, load_id) of interrupted loads
    failures/<run_id>/                         failing rows of the checks of a run
    rejections/                                values that do not parse, with file, line and column

A warehouse may start from existing tables (a landing table, a manifest and an audit
log written elsewhere); they are read in place, as epoch 0, and never written.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.upsert import upsert_by_key
from tidemark.schemas import AUDIT_SCHEMA, LANDING_COLUMNS, LANDING_SCHEMA, MANIFEST_SCHEMA
from tidemark.session import BROADCAST_ROW_LIMIT, row_count_at_most

# Values that got a file rejected, by the load that tried it.
REJECTIONS_SCHEMA = "source_file string, line_no bigint, row_num bigint, column_name string, value string, load_id string"
# One row per load of a followed folder.
LOADS_SCHEMA = (
    "batch string, landed_rows bigint, quarantined_rows bigint, new_events bigint, "
    "dim_order bigint, dim_customer bigint, fact_order_change bigint, dm_open_orders bigint, load_id string"
)
OWN_MANIFEST_SCHEMA = T.StructType(
    MANIFEST_SCHEMA.fields
    + [T.StructField("load_id", T.StringType()), T.StructField("epoch", T.LongType())]
)
CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("layout", T.StringType()),
])
EPOCH_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("started_at", T.TimestampNTZType())])
DISCARDED_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("load_id", T.StringType())])


#: Rows of a keyed table that share a part at a full build, about, and the most parts of a table.
ROWS_PER_PART, MAX_PARTS = 1 << 16, 4096
#: Two to this power neighbouring keys share a part, or more where keys lie far apart, so that about ROWS_TOGETHER rows
#: do: new events and orders have neighbouring keys, so a load touches few parts.
NEIGHBOURS, ROWS_TOGETHER = 10, 1 << 13


def new_id() -> str:
    return uuid.uuid4().hex


def part_of(key: str, n_parts: int, near: int = NEIGHBOURS) -> Column:
    """The part of a bigint key, shared by two to the power ``near`` neighbours; rows without a key share one."""
    return F.pmod(F.xxhash64(F.shiftright(key, near)), F.lit(n_parts)).cast("int")


def neighbours(df: DataFrame, *keys: str) -> dict[str, int]:
    """For each bigint key, ``near`` such that about ROWS_TOGETHER rows lie so close together.

    It follows from the keys of the middle half of the rows, so a few odd keys far off do not matter.
    """
    found = df.agg(F.count("*"), *[F.percentile_approx(key, [0.25, 0.75], 1000) for key in keys]).first()
    near = {}
    for key, ends in zip(keys, found[1:], strict=True):
        width = (ends[1] - ends[0]) * 2 * ROWS_TOGETHER // found[0] if ends else 0
        near[key] = max(NEIGHBOURS, width.bit_length() - 1)
    return near


@dataclass(frozen=True)
class Layout:
    """Where the rows of one table version lie: of each part with rows, the run that wrote it and its rows."""

    schema: T.StructType
    n_parts: int
    parts: dict[int, tuple[str, int]]
    near: int = NEIGHBOURS

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())

    def to_json(self) -> str:
        return json.dumps({"schema": self.schema.jsonValue(), "n_parts": self.n_parts, "near": self.near, "parts": [[p, *held] for p, held in self.parts.items()]})

    @classmethod
    def from_json(cls, text: str) -> Layout:
        found = json.loads(text)
        return cls(T.StructType.fromJson(found["schema"]), found["n_parts"], {p: (run, rows) for p, run, rows in found["parts"]}, found.get("near", NEIGHBOURS))


@dataclass
class BaseTables:
    """Existing tables a warehouse starts from, read in place."""

    landing: DataFrame | None = None
    manifest: DataFrame | None = None
    audit: DataFrame | None = None


class Warehouse:
    """The state of one order warehouse below ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: BaseTables | None = None, rows_per_part: int = ROWS_PER_PART):
        self.spark = spark
        self.rows_per_part = rows_per_part
        self.root = root.rstrip("/")
        self.base = base or BaseTables()
        self._epoch: int | None = None
        self._runs: dict[tuple[str, str, int], str] | None = None
        self._layouts: dict[tuple[str, str], Layout] = {}
        self._small: dict[str, bool] = {}
        self.written: dict[str, int] = {}

    # -- low-level folders -----------------------------------------------------------

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read_log(self, name: str, schema: T.StructType | str) -> DataFrame:
        path = self._path(name)
        if self._exists(path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def append_log(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(name))

    def _rows(self, rows: list[tuple], schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame(rows, schema)

    def _broadcast_small(self, name: str, df: DataFrame) -> DataFrame:
        """Broadcast one of the warehouse's per-file logs once its size has been checked.

        The manifest and the discard log hold one row per file and grow by a few rows per
        load, so the check is made once per warehouse object.
        """
        if name not in self._small:
            self._small[name] = row_count_at_most(df, BROADCAST_ROW_LIMIT)
        return F.broadcast(df) if self._small[name] else df

    # -- epochs ----------------------------------------------------------------------

    def epoch(self) -> int:
        if self._epoch is None:
            latest = self.read_log("epochs", EPOCH_SCHEMA).agg(F.max("epoch")).first()[0]
            self._epoch = 0 if latest is None else int(latest)
        return self._epoch

    def start_epoch(self, at: datetime) -> int:
        n = self.epoch() + 1
        self.append_log("epochs", self._rows([(n, at)], EPOCH_SCHEMA))
        self._epoch = n
        return n

    # -- landing and manifest --------------------------------------------------------

    def manifest_rows(self) -> DataFrame:
        """The manifest of the current epoch, with the load id of each file's rows."""
        epoch = self.epoch()
        own = self.read_log("manifest", OWN_MANIFEST_SCHEMA).where(F.col("epoch") == F.lit(epoch))
        if epoch == 0 and self.base.manifest is not None:
            base = self.base.manifest.select(
                "source_file", "load_order", "loaded_at",
                F.lit(None).cast("string").alias("load_id"), F.lit(0).cast("bigint").alias("epoch"),
            )
            own = base.unionByName(own)
        return own

    def manifest(self) -> DataFrame:
        """``source_file, load_order, loaded_at`` of every recorded load of this epoch."""
        return self.manifest_rows().select("source_file", "load_order", "loaded_at")

    def landing_rows(self) -> DataFrame:
        """Every landed row with its load id, rows of discarded loads left out."""
        own_path = self._path("landing")
        parts = []
        if self.base.landing is not None:
            parts.append(self.base.landing.select(*LANDING_COLUMNS, F.lit(None).cast("string").alias("load_id")))
        if self._exists(own_path):
            own = self.spark.read.schema(T.StructType(
                [f for f in LANDING_SCHEMA.fields if f.name != "source_file"]
                + [T.StructField("source_file", T.StringType()), T.StructField("load_id", T.StringType())]
            )).option("basePath", own_path).parquet(own_path)
            parts.append(own.select(*LANDING_COLUMNS, "load_id"))
        if not parts:
            return self._rows([], T.StructType(LANDING_SCHEMA.fields + [T.StructField("load_id", T.StringType())]))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        discarded = self.read_log("discarded", DISCARDED_SCHEMA)
        keep = F.coalesce(F.col("load_id"), F.lit(""))
        gone = self._broadcast_small("discarded", discarded.select(
            F.col("source_file").alias("_d_file"), F.coalesce("load_id", F.lit("")).alias("_d_load")
        ))
        return rows.join(gone, (rows["source_file"] == gone["_d_file"]) & (keep == gone["_d_load"]), "left_anti")

    def landed(self) -> DataFrame:
        """The landed log: rows of the loads the manifest records in this epoch."""
        listed = self._broadcast_small("manifest", self.manifest_rows().select(
            F.col("source_file").alias("_m_file"), F.coalesce("load_id", F.lit("")).alias("_m_load")
        ))
        rows = self.landing_rows()
        return rows.join(
            listed,
            (rows["source_file"] == listed["_m_file"]) & (F.coalesce(rows["load_id"], F.lit("")) == listed["_m_load"]),
            "left_semi",
        ).select(*LANDING_COLUMNS)

    def landed_by(self, load_id: str) -> DataFrame:
        """The rows that one load landed, recorded or not."""
        return self.landing_rows().where(F.col("load_id") == F.lit(load_id)).select(*LANDING_COLUMNS)

    def land(self, rows: DataFrame, load_id: str) -> None:
        """Write rows of one or more files under a new load id; nothing is recorded yet."""
        # Rebalancing by file splits large files over tasks and joins the rows of small ones.
        rows.select(*[c for c in LANDING_COLUMNS if c != "source_file"], "source_file").withColumn(
            "load_id", F.lit(load_id)
        ).hint("rebalance", F.col("source_file")).write.mode("append").partitionBy("source_file", "load_id").parquet(self._path("landing"))

    def record(self, files: DataFrame, load_id: str, loaded_at: datetime) -> None:
        """Append the files (``source_file``) to the manifest after their rows are written."""
        last = self.manifest_rows().agg(F.max("load_order")).first()[0] or 0
        order = F.row_number().over(Window.orderBy("source_file"))  # one row per file of a load
        self.append_log("manifest", files.select(
            "source_file", (order + last).cast("bigint").alias("load_order"), F.lit(loaded_at.isoformat(" ")).cast("timestamp_ntz").alias("loaded_at"),
            F.lit(load_id).alias("load_id"), F.lit(self.epoch()).cast("bigint").alias("epoch"),
        ))

    def discard(self, files: DataFrame) -> None:
        """Mark landed rows of unrecorded loads ``(source_file, load_id)`` as gone."""
        self.append_log("discarded", files.select("source_file", "load_id"))

    def rejections(self) -> DataFrame:
        """Every value that got a file rejected, with its line and column."""
        return self.read_log("rejections", REJECTIONS_SCHEMA)

    def reject(self, values: DataFrame, load_id: str) -> None:
        self.append_log("rejections", values.withColumn("load_id", F.lit(load_id)))

    # -- published tables --------------------------------------------------------------

    def landed_size(self) -> int:
        """Rows of the landing table, unrecorded ones included; Parquet footers tell them without a scan."""
        own = self._path("landing")
        base = self.base.landing.count() if self.base.landing is not None else 0
        return base + (self.spark.read.parquet(own).count() if self._exists(own) else 0)

    def parts_for(self, rows: int) -> int:
        return min(MAX_PARTS, max(1, -(-rows // self.rows_per_part)))

    def _write_parts(self, name: str, df: DataFrame, run_id: str, key: str | None, n_parts: int,
                     near: int = NEIGHBOURS, dealt: bool = False) -> dict[int, tuple[str, int]]:
        """Write rows as parts of a run: each part with rows, the run and its rows."""
        path = self._path("versions", name, run_id)
        if n_parts == 1:
            obs = Observation()
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{path}/part=0")
            return {0: (run_id, int(obs.get["rows"]))}
        rows = df.withColumn("part", part_of(key, n_parts, near))
        rows = rows if dealt else rows.hint("rebalance", F.col("part"))
        rows.write.mode("errorifexists").partitionBy("part").parquet(path)
        written = self.spark.read.schema(T.StructType([*df.schema.fields, T.StructField("part", T.IntegerType())])).parquet(path)
        return {r["part"]: (run_id, r["count"]) for r in written.groupBy("part").count().collect()}

    def _read_parts(self, name: str, layout: Layout, wanted: set[int] | None = None) -> DataFrame:
        paths = [self._path("versions", name, run, f"part={p}") for p, (run, _) in layout.parts.items() if wanted is None or p in wanted]
        return self.spark.read.schema(layout.schema).parquet(*paths) if paths else self.spark.createDataFrame([], layout.schema)

    def _parts_of(self, keys: DataFrame, key: str, layout: Layout) -> set[int]:
        """The parts that could hold the keys."""
        if layout.n_parts == 1:
            return {0}
        return {r["part"] for r in keys.select(part_of(key, layout.n_parts, layout.near).alias("part")).distinct().collect()}

    def write_version(self, name: str, df: DataFrame, run_id: str, key: str | None = None, n_parts: int = 1,
                      near: int = NEIGHBOURS, dealt: bool = False) -> DataFrame:
        """Write a whole new version of a table; it is not visible until published.

        With a ``key`` its rows are dealt to ``n_parts`` parts, two to the power ``near`` neighbouring keys together. The rows written are kept in ``written[name]``.
        ``dealt`` rows already lie together by part, as those of a version with this key, ``n_parts`` and
        ``near`` do, and are written without a shuffle.
        """
        return self._versioned(name, run_id, Layout(df.schema, n_parts, self._write_parts(name, df, run_id, key, n_parts, near, dealt), near))

    def merge_version(self, name: str, changed: DataFrame, run_id: str, key: str, gone: DataFrame | None = None) -> DataFrame:
        """Write a version with the ``changed`` rows in place of those of equal key, and without the keys in ``gone``.

        Only parts that hold such a key are read and written. Both frames are read twice, so pass stored ones.
        """
        layout = self._layouts[name, self.current_run(name)]
        n_parts = self.parts_for(layout.rows)
        if n_parts > 4 * layout.n_parts:  # the table outgrew its parts: deal all its rows anew
            layout = Layout(layout.schema, n_parts, self._write_parts(name, self._read_parts(name, layout), f"{run_id}-dealt", key, n_parts, layout.near), layout.near)
        keys = changed.select(key) if gone is None else changed.select(key).unionByName(gone.select(key))
        touched = self._parts_of(keys, key, layout)
        parts = {p: held for p, held in layout.parts.items() if p not in touched}
        if touched:
            merged = upsert_by_key(self._read_parts(name, layout, touched), changed, key)
            if gone is not None:
                left = gone.select(F.col(key).alias("_gone")).distinct()
                merged = merged.join(left, merged[key].eqNullSafe(left["_gone"]), "left_anti")
            parts |= self._write_parts(name, merged, run_id, key, layout.n_parts, layout.near)
        return self._versioned(name, run_id, Layout(layout.schema, layout.n_parts, parts, layout.near))

    def _versioned(self, name: str, run_id: str, layout: Layout) -> DataFrame:
        self._layouts[name, run_id] = layout
        self.written[name] = layout.rows
        return self._read_parts(name, layout)

    def rows_of(self, name: str, run_id: str, keys: DataFrame, key: str) -> DataFrame:
        """The rows of a version whose ``key`` is among ``keys`` (one column, distinct); other parts are not read."""
        layout = self._layouts[name, run_id]
        wanted = keys.toDF("_key")
        rows = self._read_parts(name, layout, self._parts_of(wanted, "_key", layout))
        return rows.join(wanted, rows[key].eqNullSafe(wanted["_key"]), "left_semi")

    def publish(self, names: list[str], run_id: str, at: datetime, kind: str = "published") -> None:
        """Point ``kind`` ('state' or 'published') of each table at the run's version."""
        epoch = self.epoch()
        version = (self.read_log("catalog", CATALOG_SCHEMA).agg(F.max("version")).first()[0] or 0) + 1
        self.append_log("catalog", self._rows([
            (n, run_id, epoch, at, kind, version, self._layouts[n, run_id].to_json()) for n in names], CATALOG_SCHEMA))
        runs = self._catalog()
        for n in names:
            runs[(n, kind, epoch)] = run_id

    def _catalog(self) -> dict[tuple[str, str, int], str]:
        """Newest run per (table, kind, epoch), read once; this object's publishes keep it current.

        Versions are numbered as they are published, so run times may go backwards.
        """
        if self._runs is None:
            cat = self.read_log("catalog", CATALOG_SCHEMA)
            latest = cat.groupBy("table_name", "kind", "epoch").agg(
                F.max_by(F.struct("run_id", "layout"), F.struct("version", "run_id")).alias("newest")
            ).select("table_name", "kind", "epoch", "newest.*").collect()
            self._runs = {(r["table_name"], r["kind"], r["epoch"]): r["run_id"] for r in latest}
            self._layouts |= {(r["table_name"], r["run_id"]): Layout.from_json(r["layout"]) for r in latest}
        return self._runs

    def current_run(self, name: str, kind: str = "state") -> str | None:
        return self._catalog().get((name, kind, self.epoch()))

    def table(self, name: str, kind: str = "state") -> DataFrame | None:
        """The table's current version of the given kind, or None if there is none."""
        run = self.current_run(name, kind)
        if run is None:
            return None
        return self.version(name, run)

    def version(self, name: str, run_id: str) -> DataFrame:
        """One version of a table, published or just written."""
        return self._read_parts(name, self._layouts[name, run_id])

    def rows_before(self, name: str, attempts: str) -> int:
        """Rows of a table's newest state that no run with the prefix ``attempts`` wrote."""
        runs = self.read_log("catalog", CATALOG_SCHEMA).where(
            (F.col("table_name") == name) & (F.col("kind") == "state") & (F.col("epoch") == self.epoch()) & ~F.col("run_id").startswith(attempts)
        )
        newest = runs.agg(F.max_by("layout", "version")).first()[0]
        return 0 if newest is None else Layout.from_json(newest).rows

    def published(self, name: str) -> DataFrame | None:
        """The newest version of a table whose run passed every check."""
        return self.table(name, "published")

    # -- audit -------------------------------------------------------------------------

    def audit(self) -> DataFrame:
        own = self.read_log("audit", AUDIT_SCHEMA)
        if self.base.audit is not None:
            own = self.base.audit.select(*[f.name for f in AUDIT_SCHEMA.fields]).unionByName(own)
        return own

    def append_audit(self, rows: DataFrame) -> None:
        self.append_log("audit", rows.select(*[f.name for f in AUDIT_SCHEMA.fields]))

    def failures_path(self, run_id: str) -> str:
        return self._path("failures", run_id)


def open_warehouse(spark: SparkSession, root: str, source_dir: str | None = None) -> Warehouse:
    """A warehouse at ``root``, starting from the tables of ``source_dir`` when given."""
    warehouse = Warehouse(spark, root)
    if source_dir:
        def read(name: str) -> DataFrame | None:
            path = f"{source_dir.rstrip('/')}/{name}.parquet"
            return spark.read.parquet(path) if warehouse._exists(path) else None

        landing = read("order_change_log")
        if landing is None:
            raise FileNotFoundError(f"no order_change_log.parquet in {source_dir}")
        warehouse.base = BaseTables(landing=landing, manifest=read("loaded_files"), audit=read("metadata_audit"))
    return warehouse
