"""Jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings`` (Parquet).

Each takes the session and the folder, and applies one operator with its production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import cover_tree, divergence, fill_middle, line_chunks, mixing, packing, page_text, quality, records, secret_scan, simhash, toxicity, wordpiece
from tidemark.session import fresh_dir

SEQUENCE_SIZE = 1024


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def byte_bpe_file() -> str:
    """The vocabulary file below $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return wordpiece.count_tokens(read(spark, folder, "documents"), byte_bpe_file())


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records, read them back and sum them up.

    Returns doc_id, start (ids of all documents before it), n_tokens and the CRC-32 of its ids.
    """
    target = fresh_dir(spark, "records")
    records.write_records(read(spark, folder, "documents"), target, byte_bpe_file())
    index = records.read_index(spark, target)
    n_files = index.select("part").distinct().count()
    found = records.read_records(index.repartition(max(1, n_files), "part").sortWithinPartitions("part", "at"), target)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens, with the CRC-32 of its ids."""
    packed = packing.pack(read(spark, folder, "documents"), byte_bpe_file(), SEQUENCE_SIZE)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), width=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one holds."""
    return line_chunks.remove_repeated_chunks(read(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and all spans.

    A span reads kind:start:end. The digest is the SHA-256 of the basic kinds' spans.
    """
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    basic = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(written(of(*basic)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its mixing cell, its words, its chance of being drawn and the draw."""
    found = mixing.sample_mix(read(spark, folder, "documents"))
    return found.select(F.col("key_id").alias("doc_id"), *mixing.DIMENSIONS, "tokens", "chance", "drawn")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector, at a cosine of 0.98 within its label."""
    return cover_tree.near_vectors(read(spark, folder, "embeddings"), 0.98)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and the prediction at 0.7."""
    found = toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def fill_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    found = fill_middle.fill_middle(read(spark, folder, "documents"))
    rebuilt = fill_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source stray from the other sources and from its language."""
    return divergence.audit_sources(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    return page_text.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
