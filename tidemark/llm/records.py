"""Token sequences as length-delimited binary records, with an offset index for shuffled reads.

A record is the length of its data (unsigned 64-bit), a masked CRC-32 of those eight bytes,
the data, and a masked CRC-32 of the data; numbers are little-endian. The data is one byte
that tells whether a document id follows, the id (signed 64-bit), and the token ids
(unsigned, 16-bit if the vocabulary allows it, which the first byte also tells, else 32-bit).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tokens import encoder
from tidemark.llm.words import text_slices

HEAD, BODY, CHECK = struct.Struct("<QI"), struct.Struct("<Bq"), struct.Struct("<I")
HAS_ID, WIDE = 1, 2
#: Bytes read from a file at a time. A longer record is still read whole.
READ_BYTES = 8 << 20

INDEX = pa.schema([
    ("doc_id", pa.int64()), ("file", pa.string()), ("part", pa.int32()),
    ("at", pa.int64()), ("bytes", pa.int64()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
])


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data holding checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    wide = len(ids) > 0 and int(ids.max()) > 0xFFFF
    data = BODY.pack(HAS_ID * (doc_id is not None) + WIDE * wide, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(data))
    return length + CHECK.pack(masked(length)) + data + CHECK.pack(masked(data))


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """The document id and token ids of one record; raises ValueError if a checksum is wrong."""
    length, check = HEAD.unpack_from(record)
    data = record[HEAD.size : -CHECK.size]
    if check != masked(record[:8]) or length != len(data) or CHECK.unpack(record[-CHECK.size :])[0] != masked(data):
        raise ValueError("damaged record")
    flags, doc_id = BODY.unpack_from(data)
    ids = np.frombuffer(data, "<u4" if flags & WIDE else "<u2", offset=BODY.size).astype("<u4")
    return (doc_id if flags & HAS_ID else None), ids


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write them as records in ascending order of doc_id.

    ``folder`` is a new folder on storage that all executors share, as a path or URI. Each
    task writes one record file; the index, a Parquet table in ``folder/index``, lists the
    records of the attempts that succeeded, so files of lost attempts are never read.
    Null ids come first. Rows with the same id follow each other by a hash of their text. A
    null or empty text is its end id alone. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, tokens = TaskContext.get().partitionId(), 0, 0
        storage, base = FileSystem.from_uri(folder)
        storage.create_dir(base)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        with storage.open_output_stream(f"{base}/{name}") as file:
            for batch in batches:
                for rows in text_slices(batch, "text"):
                    found = []
                    for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(tokenizer).encode(rows.column("text")), strict=True):
                        values = np.frombuffer(ids.as_py() + end, "<u4")
                        record = frame(doc_id, values)
                        file.write(record)
                        found.append((doc_id, name, part, at, len(record), tokens, len(values)))
                        at, tokens = at + len(record), tokens + len(values)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), INDEX.types, strict=True)], schema=INDEX)

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = docs.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    schema = "doc_id long, file string, part int, at long, bytes long, tokens_before long, n_tokens long"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies, and ``start``: the tokens of all records before it."""
    index = spark.read.parquet(f"{folder}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return index.join(files, "part").withColumn("start", F.col("before") + F.col("tokens_before")).drop("before", "tokens_before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, in any order: doc_id, start, ids.

    ``index`` is the result of ``read_index`` or any selection of its rows. ``ids`` holds
    little-endian unsigned 32-bit integers. Records that lie side by side are read together.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = FileSystem.from_uri(folder)
        file, opened = None, None
        for batch in batches:
            for rows in runs(batch.to_pylist()):
                if rows[0]["file"] != opened:
                    opened = rows[0]["file"]
                    file = storage.open_input_file(f"{base}/{opened}")
                first = rows[0]["at"]
                data = file.read_at(rows[-1]["at"] + rows[-1]["bytes"] - first, first)
                records = [unframe(data[r["at"] - first :][: r["bytes"]]) for r in rows]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([r[0] for r in records], pa.int64()),
                    "start": pa.array([r["start"] for r in rows], pa.int64()),
                    "ids": pa.array([r[1].tobytes() for r in records], pa.binary()),
                })

    return index.select("file", "at", "bytes", "start").mapInArrow(read, "doc_id long, start long, ids binary")


def runs(rows: list[dict]) -> Iterator[list[dict]]:
    """Cut rows into runs of neighbouring records of one file, up to READ_BYTES each."""
    run: list[dict] = []
    for row in rows:
        last = run[-1] if run else None
        if last and (row["file"] != last["file"] or row["at"] != last["at"] + last["bytes"] or row["at"] - run[0]["at"] > READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run
