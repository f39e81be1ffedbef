"""Mixing sources to target weights by iterative proportional fitting."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text_keys import TEXT_KEY
from tidemark.session import broadcast_if_small, reusable

#: The dimensions whose shares of tokens are controlled.
DIMENSIONS = ("source", "lang", "topic")
#: Topics by the words or marks that tell them; the first that fits counts.
TOPICS = {
    "legal": r"(?i)licen[cs]e|all rights reserved|copyright",
    "contact": r"[A-Za-z0-9._-]+@[A-Za-z0-9-]+\.[A-Za-z]",
    "tables": r"\s\|\s",
    "figures": r"\d{3}",
}


def topic(text: Column) -> Column:
    """The topic of a text by TOPICS; "general" if none fits."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def level(tokens: np.ndarray, rates: np.ndarray, total: float) -> float:
    """The scale at which ``tokens * min(1, scale * rates)`` adds up to ``total``, or to all tokens if these are fewer."""
    if not len(tokens):
        return 1.0
    order = np.argsort(-rates)
    tokens, rates = tokens[order], rates[order]
    used_up = np.cumsum(tokens) - tokens  # if all before are taken whole
    scales = np.maximum(total - used_up, 0) / np.cumsum((tokens * rates)[::-1])[::-1]
    fits = np.flatnonzero(scales * rates <= 1)
    return scales[fits[0]] if len(fits) else 1 / rates[-1]


def tempered(cells: DataFrame, dimension: str, total: float, power: float) -> DataFrame:
    """Target tokens for each value of a dimension: its natural share to a power below 1, rescaled.

    Flattens the mix: large sources lose weight to small ones, but keep their order. A value with
    fewer tokens than that gives all it has, and the others share the rest in proportion.
    """
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens")).collect()
    tokens = np.array([row["tokens"] for row in sums], float)
    rates = tokens ** (power - 1)
    targets = tokens * np.minimum(1, level(tokens, rates, total) * rates)
    return cells.sparkSession.createDataFrame([(row[0], float(t)) for row, t in zip(sums, targets, strict=True)], f"{dimension} string, target double")


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = 10_000, tolerance: float = 1e-7) -> DataFrame:
    """Fit the weights of cells to marginal targets: cells with ``weight``.

    ``cells`` has the dimensions and ``tokens``; ``targets`` has for each dimension a table
    (value, target). A cell's weight is its tokens times a factor for each of its values, and
    never above its tokens. Each step sets the factors of one dimension so that the cells of each
    value add up to its target in spite of that limit. Ends when a sweep over all dimensions
    changes no weight by more than ``tolerance`` of the cell's tokens, or after so many sweeps. If
    no weights meet all targets, those of the last dimension are met. The cells, one for each
    combination of values, are fitted in the driver's memory.
    """
    cells = cells.select(*targets, "tokens")
    rows = cells.collect()
    tokens = np.array([row["tokens"] for row in rows], float)
    fits = []
    for dimension, table in targets.items():
        places = defaultdict(list)
        for k, row in enumerate(rows):
            places[row[dimension]].append(k)
        fits.append([(np.array(places[value]), target) for value, target in table.collect() if value in places])
    factors, shares = np.ones((len(fits), len(rows))), np.ones(len(rows))
    for _ in range(sweeps):
        before = shares
        for d, values in enumerate(fits):
            rates = np.delete(factors, d, axis=0).prod(axis=0)
            for at, target in values:
                factors[d, at] = np.clip(level(tokens[at], rates[at], target), 1e-90, 1e90)
            shares = np.minimum(1, rates * factors[d])
        if np.abs(shares - before).max(initial=0) <= tolerance:
            break
    schema = T.StructType([*cells.schema, T.StructField("weight", T.DoubleType())])
    return cells.sparkSession.createDataFrame([(*row, float(w)) for row, w in zip(rows, tokens * shares, strict=True)], schema)


def sample_mix(docs: DataFrame, share: float = 0.8, power: float = 0.8, seed: int = 42) -> DataFrame:
    """Each document's chance of being drawn, and whether it is: TEXT_KEY, DIMENSIONS, tokens, chance, drawn.

    ``docs`` has doc_id, text, source and lang; other columns are ignored. Tokens are words
    between white space. About ``share`` of all tokens are kept, with the marginal targets of
    ``tempered``. A document's chance is its cell's fitted weight over the cell's tokens. The draw
    compares it with a hash of the document, so a lost task draws the same again. Null sources
    and languages form values of their own. Texts without words weigh nothing and are drawn
    like the rest of their cell. Rows that repeat both doc_id and text are drawn together.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("key_id"),
        F.xxhash64("text").alias("key_hash"),
        *(F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ("source", "lang")),
        topic(F.coalesce("text", F.lit(""))).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
    )
    sized = reusable(sized, "sized")
    cells = reusable(sized.groupBy(*DIMENSIONS).agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("tokens")), "cells")
    total = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    targets = {d: tempered(cells, d, total, power) for d in DIMENSIONS}
    chances = rake(cells, targets).select(*DIMENSIONS, (F.col("weight") / F.col("tokens")).alias("chance"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *TEXT_KEY), F.lit(1 << 52)) / float(1 << 52) < F.col("chance")
    return sized.join(reusable(chances, "chances"), list(DIMENSIONS)).withColumn("drawn", drawn)


def keep_drawn(docs: DataFrame, share: float = 0.8, power: float = 0.8, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` that ``sample_mix`` draws, with all their columns."""
    left_out = sample_mix(docs, share, power, seed).where(~F.col("drawn")).select(*TEXT_KEY).distinct()
    left_out = broadcast_if_small(reusable(left_out, "left-out"))
    same = F.xxhash64(docs["text"]).eqNullSafe(left_out["key_hash"]) & docs["doc_id"].cast("long").eqNullSafe(left_out["key_id"])
    return docs.join(left_out, same, "left_anti")
