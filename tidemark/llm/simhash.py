"""SimHash near-duplicates, found by the bit counts of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.components import connected
from tidemark.llm.text_keys import TEXT_KEY, same_text, text_key, with_text_key
from tidemark.llm.words import text_slices
from tidemark.session import broadcast_if_small, reusable, spread_thin_scan

#: Bits of a fingerprint, and of each segment whose set bits are counted.
BITS, SEGMENT = 64, 3
#: For the first bit of each segment, the worth of its count in an embedding: room for one step below 0 and above SEGMENT.
DIGITS = {at: (SEGMENT + 3) ** k for k, at in enumerate(range(0, BITS, SEGMENT))}
#: White space between words, beside the plain space.
OTHER_SPACE = b"\t\n\x0b\x0c\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + OTHER_SPACE, b"abcdefghijklmnopqrstuvwxyz" + b" " * 5)


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the shingles of ``width`` words, repeats included; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = [w for w in (text or "").encode().translate(LOWER).split(b" ") if w]
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = np.fromiter(
        (xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends[min(width, len(words)) - 1 :], strict=False)), "<u8"
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(width: int):
    """Arrow UDF: the fingerprint of each text as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            values = [fingerprint(text, width) for part in parts for text in part.column(0).to_pylist()]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    hashed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(hashed, "long").asNondeterministic()


def embedding(value: Column) -> Column:
    """The number of set bits in each segment of a fingerprint, as the digits of one integer.

    Moving a fingerprint by one bit moves exactly one count by one, hence the Manhattan distance
    of two embeddings is never above the number of differing bits.
    """
    counts = (F.bit_count(F.shiftrightunsigned(value, at).bitwiseAND(2**SEGMENT - 1)).cast("long") * digit for at, digit in DIGITS.items())
    return reduce(Column.__add__, counts)


def signed(value: int) -> int:
    """An unsigned 64-bit integer as Spark's long."""
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def turns(reach: int) -> list[tuple[int, int, int]]:
    """Every way to turn up to ``reach`` bits: the move of the embedding, the bits, and those of them that are set before."""
    found = []
    for bits in (c for n in range(reach + 1) for c in combinations(range(BITS), n)):
        for was in product((0, 1), repeat=len(bits)):
            move = sum(DIGITS[b - b % SEGMENT] * (1 - 2 * w) for b, w in zip(bits, was, strict=True))
            found.append((move, signed(sum(1 << b for b in bits)), signed(sum(w << b for b, w in zip(bits, was, strict=True)))))
    return found


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one distinct long column, ``fingerprint``. Range join: embeddings within the
    Manhattan distance ``max_bits`` share a grid point within half that distance of both, so only
    fingerprints that meet another at a grid point are compared, and only there. Exact check: two
    fingerprints differ in at most ``max_bits`` bits if and only if some value lies within half as
    many bits of both, and that value's embedding is a grid point where they meet. All that reach
    one value of a grid point are linked to the smallest of them: a group of any size costs one
    link for each member, and each link is within the distance.
    """
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4")
    ways = turns(max_bits // 2)
    moves = F.array(*(F.lit(m) for m in sorted({move for move, *_ in ways})))
    ways = F.broadcast(prints.sparkSession.createDataFrame(ways, "move long, bits long, were_set long"))  # of fixed size
    prints = spread_thin_scan(prints, "fingerprint")  # a small table from which many rows are made
    near = prints.select("fingerprint", embedding(F.col("fingerprint")).alias("own"), F.explode(moves).alias("move"))
    near = near.select("fingerprint", "move", (F.col("own") + F.col("move")).alias("point"))
    met = near.groupBy("point").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    met = broadcast_if_small(reusable(met.select("point"), "met"))
    meeting = near.join(met, "point", "left_semi").join(ways, "move").where(F.col("fingerprint").bitwiseAND(F.col("bits")) == F.col("were_set"))
    around = reusable(meeting.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("bits")).alias("value")), "around")
    least = around.groupBy("value").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    links = around.join(least.drop("high"), "value").select(F.col("low").alias("a"), F.col("fingerprint").alias("b"))
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def grouped(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """For each row of ``docs`` its TEXT_KEY, fingerprint, group (``root``) and the group's smallest id."""
    hashed = with_text_key(docs).select(*TEXT_KEY, fingerprints(width)("text").alias("fingerprint"))
    hashed = reusable(hashed, "fingerprints")
    prints = reusable(hashed.groupBy("fingerprint").agg(F.min("key_id").alias("least")), "prints")
    roots = connected(similar_fingerprints(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left")
    rooted = reusable(rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = reusable(rooted.join(names, "root").select("fingerprint", "root", "component_id"), "named")
    return hashed.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked: doc_id, fingerprint (long), component_id.

    ``docs`` has doc_id and text; other columns are ignored. ``component_id`` is the smallest
    doc_id that a document reaches by links of at most ``max_bits`` differing bits. Texts without
    words, null ones included, have fingerprint 0 and link like any other. Rows without doc_id
    are linked too, but never name a group unless it has no other rows; its component_id is
    then null. Repeated rows stay, in one group.
    """
    return grouped(docs, width, max_bits).select(F.col("key_id").alias("doc_id"), "fingerprint", "component_id")


def keep_one(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest doc_id.

    All columns stay. Among rows of one id a hash of the text decides; rows that repeat both stay
    only once. A group whose rows all lack an id keeps one of them.
    """
    order = F.struct(F.col("key_id").isNull().alias("last"), *TEXT_KEY)
    members = reusable(grouped(docs, width, max_bits).select("root", *TEXT_KEY), "members")
    first = members.groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    others = members.join(broadcast_if_small(reusable(first, "first")), "root").where(order != F.col("first"))
    others = broadcast_if_small(reusable(others.select(*TEXT_KEY).distinct(), "others"))
    repeats = members.groupBy(*TEXT_KEY).agg(F.count("*").alias("n")).where("n > 1")
    repeats = broadcast_if_small(reusable(repeats.select(*TEXT_KEY), "repeats"))
    # The texts themselves move only where a list is too long to send to all of them.
    held = docs.select(F.struct(*docs.columns).alias("row"), *text_key())
    held = held.join(others, same_text(held, others), "left_anti")
    once = held.join(repeats, same_text(held, repeats), "left_anti")
    again = held.join(repeats, same_text(held, repeats), "left_semi").dropDuplicates(TEXT_KEY)
    return once.unionByName(again).select("row.*")
