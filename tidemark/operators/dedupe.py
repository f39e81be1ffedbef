"""Deduplication of an at-least-once log and delivery analysis.

A sequence number identifies an event. Its earliest landing, by (file name, row number),
is the event; every other copy is ignored whatever its payload. A copy is a redelivery
when an earlier-named file already carried its sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import all_equal
from tidemark.session import deal


def dedupe_changes(
    df: DataFrame,
    seq: str = "tx_seq",
    arrival_cols: Sequence[str] = ("source_file", "row_num"),
    part: Column | None = None,
) -> DataFrame:
    """Keep the earliest landing of each non-NULL sequence number.

    One aggregate keyed on the sequence: ``min`` of a struct led by the arrival columns
    picks the whole earliest row. Such a minimum sorts its input, so rows are dealt by sequence
    first, to as many tasks as their number needs: what a task sorts does not grow with the log.
    A sequence has only a handful of copies, so no key is hot.

    ``part``, a function of the sequence, deals the rows of equal value to one task, so that they can
    be stored by it without another shuffle.
    """
    cols = df.columns
    rest = [c for c in cols if c != seq and c not in arrival_cols]
    rows, keys = df.where(F.col(seq).isNotNull()), [seq]
    if part is None:
        rows = deal(rows, seq)
    else:
        rows, keys = deal(rows.withColumn("_part", part), "_part"), ["_part", seq]
    picked = rows.groupBy(*keys).agg(F.min(F.struct(*arrival_cols, *rest)).alias("_kept"))
    return picked.select(*[F.col(seq) if c == seq else F.col(f"_kept.{c}").alias(c) for c in cols])


def flag_deliveries(
    df: DataFrame,
    seq: str = "tx_seq",
    batch: str = "source_file",
    arrival_cols: Sequence[str] = ("source_file", "row_num"),
) -> DataFrame:
    """Add ``is_event`` (the kept copy) and ``is_redelivered`` to every delivered row.

    The first batch and the kept arrival of each sequence are aggregated, from rows dealt by
    sequence as in ``dedupe_changes``, and joined back; adaptive execution splits the join's partition
    of a sequence delivered a great many times. A NULL sequence is never an event and never a redelivery.
    """
    arrivals = df.where(F.col(seq).isNotNull()).select(F.col(seq).alias("_seq"), *dict.fromkeys([batch, *arrival_cols]))
    firsts = (
        deal(arrivals, "_seq")
        .groupBy("_seq")
        .agg(F.min(batch).alias("_first_batch"), F.min(F.struct(*arrival_cols)).alias("_kept"))
    )
    joined = df.join(firsts, df[seq] == firsts["_seq"], "left")
    kept = F.struct(*[joined[c] for c in arrival_cols])
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(kept == F.col("_kept"), F.lit(False)).alias("is_event"),
        F.coalesce(df[batch] > F.col("_first_batch"), F.lit(False)).alias("is_redelivered"),
    )


def redelivered_changes(df: DataFrame, seq: str = "tx_seq", batch: str = "source_file") -> DataFrame:
    """Rows whose sequence number an earlier-named file already carried."""
    return flag_deliveries(df, seq, batch).where("is_redelivered").drop("is_event", "is_redelivered")


def first_deliveries(df: DataFrame, seq: str = "tx_seq", batch: str = "source_file") -> DataFrame:
    """Rows no earlier-named file carried: NULL sequences and same-file copies included."""
    return flag_deliveries(df, seq, batch).where(~F.col("is_redelivered")).drop("is_event", "is_redelivered")


def same_file_duplicates(
    df: DataFrame, payload: Sequence[str], seq: str = "tx_seq", batch: str = "source_file"
) -> DataFrame:
    """Sequence numbers that occur more than once inside one file.

    ``identical`` is true when every copy carries the same payload, NULL equal to NULL:
    the least and greatest payload structs of the group are then equal.
    """
    shape = F.struct(*payload)
    grouped = (
        df.where(F.col(seq).isNotNull())
        .groupBy(batch, seq)
        .agg(F.count("*").alias("copies"), F.min(shape).alias("_lo"), F.max(shape).alias("_hi"))
        .where("copies > 1")
    )
    same = all_equal([F.col(f"_lo.{c}") for c in payload], [F.col(f"_hi.{c}") for c in payload])
    return grouped.select(batch, seq, "copies", same.alias("identical"))


def conflicting_redeliveries(
    df: DataFrame,
    payload: Sequence[str],
    seq: str = "tx_seq",
    arrival_cols: Sequence[str] = ("source_file", "row_num"),
) -> DataFrame:
    """Sequence numbers delivered with two or more distinct payloads.

    Copies first collapse to one row per (sequence, payload), which counts versions
    exactly. A column differs when its least and greatest values across the versions,
    with NULL kept as a value of its own, are not equal.
    """
    flagged = [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in payload]
    versions = (
        df.where(F.col(seq).isNotNull())
        .groupBy(seq, F.struct(*flagged).alias("_p"))
        .agg(F.count("*").alias("_rows"), F.min(F.struct(*arrival_cols)).alias("_kept"))
    )
    aggs = [
        F.sum("_rows").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("_kept").alias("_kept"),
    ]
    for c in payload:
        aggs += [F.min(f"_p.{c}").alias(f"_lo_{c}"), F.max(f"_p.{c}").alias(f"_hi_{c}")]
    per_seq = versions.groupBy(seq).agg(*aggs).where("versions > 1")
    differs = [F.when(~F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")), F.lit(c)) for c in payload]
    return per_seq.select(
        seq,
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "versions",
        F.col(f"_kept.{arrival_cols[0]}").alias("kept_file"),
        F.col(f"_kept.{arrival_cols[1]}").alias("kept_row_num"),
        F.concat_ws(",", *differs).alias("differing_columns"),
    )
