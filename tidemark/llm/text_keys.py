"""Keys that tell documents apart even where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that agree in these columns have the same id and, but for a hash collision under one id, the same text.
TEXT_KEY = ("key_id", "key_hash")


def text_key() -> list[Column]:
    """TEXT_KEY of rows with doc_id and text; a null id has a key like any other."""
    return [F.col("doc_id").cast("long").alias("key_id"), F.xxhash64("text").alias("key_hash")]


def with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", *text_key())


def same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["key_hash"].eqNullSafe(right["key_hash"]) & left["key_id"].eqNullSafe(right["key_id"])
