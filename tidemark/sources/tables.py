"""Reading the warehouse's input tables and the landed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import LANDING_COLUMNS, STAGE_COLUMNS
from tidemark.session import broadcast_if_small


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_log(change_log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of the change log whose file the manifest lists as loaded.

    A file whose run stopped before it was recorded is not part of the log. The manifest
    has one row per file, so it is broadcast once its size is checked; a landing table
    partitioned by ``source_file`` is then pruned to the listed files at run time.
    """
    listed = broadcast_if_small(manifest.select("source_file").distinct())
    return change_log.select(*LANDING_COLUMNS).join(listed, "source_file", "left_semi").select(*LANDING_COLUMNS)


def record_key(file_col: str = "source_file", row_col: str = "row_num"):
    """``<file>:<row>`` identifying one delivered row; NULL if either part is NULL."""
    return F.concat(F.col(file_col), F.lit(":"), F.col(row_col).cast("string"))


def stage_changes(landed: DataFrame) -> DataFrame:
    """The landed log with its record key, one row per delivery, repeats kept."""
    return landed.select(record_key().alias("record_key"), *LANDING_COLUMNS).select(*STAGE_COLUMNS)
