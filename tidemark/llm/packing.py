"""Packing documents into fixed-size token sequences by cutting-stock column generation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.cutting_stock import whole_plan
from tidemark.llm.tokens import encoder
from tidemark.llm.words import text_slices
from tidemark.session import reusable

#: Lengths are planned in steps of so many tokens, so that the linear program stays small.
STEP = 8

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("task", pa.int32()), ("kind", pa.int32()), ("rank", pa.int64()), ("ids", pa.binary()),
])


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Token ids of each document in pieces: full sequences, then the tail.

    ``kind`` is the piece's length in steps, rounded up; ``rank`` numbers the pieces of one
    kind within their task, so a global rank needs only the counts of each task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(tokenizer).encode(part.column("text")), strict=True):
                    data = ids.as_py() + end
                    for at in range(0, len(data), 4 * size):
                        piece = data[at : at + 4 * size]
                        kind = -(-len(piece) // (4 * STEP))
                        rows.append((doc_id, at // 4, len(piece) // 4, len(data) // 4, task, kind, seen[kind], piece))
                        seen[kind] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECES.types, strict=True)], schema=PIECES)

    schema = "doc_id long, start long, length long, doc_tokens long, task int, kind int, rank long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each kind over all tasks, from 0."""
    earlier = Window.partitionBy("kind").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("task", "kind").agg(F.count("*").alias("n"))
    before = reusable(counts.select("task", "kind", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "ranks")
    return pieces.join(before, ["task", "kind"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "task")


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file. Each document ends with ``end_id``.
    It is cut at multiples of ``size``; a piece of full size is a sequence of its own. The
    histogram of tail lengths goes to a cutting-stock linear program. Its patterns say which
    lengths share a sequence, and the tails fill them by rank. The tails that whole-number
    patterns leave over (a few for each length) are laid end to end and cut at the
    sequences' borders, so that only the last sequence is short.

    Returns one row for each piece: doc_id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset in the sequence, ids (little-endian unsigned 32-bit).
    A null or empty text is its end id alone. Rows that repeat a doc_id are packed each for
    itself, other columns are ignored, and an empty table gives no rows.
    """
    if size % STEP:
        raise ValueError(f"size must be a multiple of {STEP}")
    top = size // STEP
    pieces = ranked(reusable(cut_documents(docs, tokenizer, size, end_id), "pieces"))
    # One row for each length step: the plan sees a histogram, never documents.
    totals = {r["kind"]: r["n"] for r in pieces.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    counts = np.array([totals.get(kind, 0) for kind in range(top + 1)], np.int64)
    n_alone, counts[top] = int(counts[top]), 0
    plan, _ = whole_plan(counts, top)
    slots, filled, sequence = [(top, 0, n_alone, 0, 1)], Counter(), n_alone
    for pattern, uses in plan:
        for kind in np.flatnonzero(pattern).tolist():
            each = int(pattern[kind])
            slots.append((kind, filled[kind], filled[kind] + each * uses, sequence, each))
            filled[kind] += each * uses
        sequence += uses

    spark = docs.sparkSession
    table = spark.createDataFrame(slots, "slot_kind int, low long, high long, first_sequence long, each long")
    own_slot = (F.col("kind") == F.col("slot_kind")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = pieces.join(F.broadcast(table), own_slot, "left")  # a few rows for each length step
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    alone = placed.where(F.col("kind") == top).withColumn("offset", F.lit(0).cast("long"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("kind"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    shared = placed.where((F.col("kind") < top) & F.col("sequence_id").isNotNull())
    shared = shared.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    left_over = end_to_end(placed.where(F.col("sequence_id").isNull()), size, sequence)
    return alone.select(columns).unionByName(shared.select(columns)).unionByName(left_over.select(columns))


def end_to_end(pieces: DataFrame, size: int, first_sequence: int) -> DataFrame:
    """Lay a few pieces one after another and cut them at multiples of ``size``.

    The running sum has no partition key; the plan leaves over a bounded number of pieces.
    """
    before = Window.orderBy("kind", "rank").rowsBetween(Window.unboundedPreceding, -1)
    laid = pieces.withColumn("at", F.coalesce(F.sum("length").over(before), F.lit(0)))
    last = F.floor((F.col("at") + F.col("length") - 1) / size)
    laid = laid.withColumn("part", F.explode(F.sequence(F.floor(F.col("at") / size), last)))
    begin = F.greatest(F.col("at"), F.col("part") * size)
    stop = F.least(F.col("at") + F.col("length"), (F.col("part") + 1) * size)
    return laid.select(
        "doc_id",
        (F.col("start") + begin - F.col("at")).alias("start"),
        (stop - begin).alias("length"),
        "doc_tokens",
        (F.col("part") + first_sequence).alias("sequence_id"),
        (begin - F.col("part") * size).alias("offset"),
        F.substring("ids", ((begin - F.col("at")) * 4 + 1).cast("int"), ((stop - begin) * 4).cast("int")).alias("ids"),
    )
