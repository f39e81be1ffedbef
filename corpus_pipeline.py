"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the rows that the stage before it kept and the folder of the
tables, and returns the rows it keeps. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs, line_chunks, mixing, packing, quality, simhash
from tidemark.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality.keep_good(docs, jobs.read(spark, folder, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With passages only where they occur first; ``n_chars`` follows the new text."""
    return line_chunks.clean_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs, width=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents drawn to meet the target weights of sources, languages and topics."""
    return mixing.keep_drawn(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every token in sequences of 1,024, with the ids."""
    return packing.pack(docs, jobs.byte_bpe_file(), jobs.SEQUENCE_SIZE)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents; each result is written to the shared folder and read again."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
