"""Embedding near-duplicates by dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected
from tidemark.session import reusable

#: Vectors in a block, on average. Two blocks are compared in one task.
BLOCK = 1024
#: Tasks that share the pairs of blocks, at most.
MOST_TASKS = 20_000
#: Nodes with so many vectors or fewer are compared directly.
LEAF = 32
#: Added to bounds on angles, far above the rounding of double precision.
SLACK = 1e-6


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ik,jk->ij", a, b)


class Node:
    """Vectors within ``radius`` of the first of them. Distances are angles, which form a metric."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray, cover: float):
        self.vectors, self.members, self.cover = vectors, members, cover
        self.radius = float(self.angles(members).max()) if len(members) > 1 else 0.0

    def angles(self, members: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(cosines(self.vectors[members], self.vectors[members[:1]])[:, 0], -1, 1))

    @cached_property
    def parts(self) -> list[Node]:
        """The next level: nodes that cover half the radius. A small node is its only part."""
        if len(self.members) <= LEAF or self.radius == 0:
            return [self]
        cover = self.cover / 2
        while cover >= self.radius:
            cover /= 2
        left, found = self.members, []
        while len(left):
            inside = self.angles(left) <= cover
            inside[0] = True
            found.append(Node(self.vectors, left[inside], cover))
            left = left[~inside]
        return found


def close_pairs(a: Node, b: Node, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs, one from each tree, with at least that cosine.

    Both trees are walked together. Parts whose centres are further apart than the threshold and
    both radii hold no pair and are left out.
    """
    limit, waiting = np.arccos(least_cosine) + SLACK, [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if a.parts == [a] and b.parts == [b]:
            i, j = np.nonzero(cosines(a.vectors[a.members], b.vectors[b.members]) >= least_cosine)
            yield a.members[i], b.members[j]
            continue
        centres = [x.vectors[[p.members[0] for p in x.parts]] for x in (a, b)]
        radii = [np.array([p.radius for p in x.parts]) for x in (a, b)]
        apart = np.arccos(np.clip(cosines(*centres), -1, 1)) - radii[0][:, None] - radii[1]
        waiting += [(a.parts[i], b.parts[j]) for i, j in np.argwhere(apart <= limit).tolist()]


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the pairs (a, b) connect it with."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_blocks(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links between two blocks, or within one, summed up for each vector: node, links, root."""
    rows = rows.sort_values("node", ignore_index=True)
    vectors = np.stack(rows["embedding"]).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares in range
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
    blocks = [np.flatnonzero(rows["block"] == block) for block in (rows["low"][0], rows["high"][0])]
    found = []
    if all(map(len, blocks)):
        trees = [Node(vectors, block, np.pi) for block in blocks]
        found = list(close_pairs(*trees, least_cosine))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[side] for pair in found)]) for side in (0, 1))
    np.add.at(links, a, copies[b])
    if rows["low"][0] != rows["high"][0]:
        np.add.at(links, b, copies[a])
    else:  # a vector was also compared with itself
        links[blocks[0]] -= 1
    root = local_roots(a, b, len(rows))
    result = pd.DataFrame({"node": rows["node"], "links": links, "root": rows["node"].to_numpy()[root]})
    return result[(result["links"] > 0) | (result["root"] != result["node"])]


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding (array of numbers, of one length within a label) and label;
    other columns are ignored. Two vectors are linked if their cosine in double precision is at
    least ``least_cosine``. Those that are null, empty, zero or hold null or non-finite values,
    and those without label, link with nothing. ``component_id`` is the smallest vec_id that
    links reach; ``kept`` marks the row that has it. Each input row gives one row.

    Equal vectors are compared once, with their number. The distinct vectors of a label are dealt
    into blocks, every two blocks meet in a task of their own, and each task returns sums and
    one link for each vector, never its pairs. High-dimensional vectors without structure leave
    little to prune, so the work then grows with the square of the largest label.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.when(usable, numbers).alias("embedding"))

    distinct = rows.where("embedding is not null").groupBy("label", "embedding")
    distinct = distinct.agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    distinct = reusable(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    sizes = distinct.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = distinct.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    # The rows lie by label so far. A number of partitions keeps small tables from being joined into one task.
    n_pairs = sizes.agg(F.sum(F.col("blocks") * (F.col("blocks") + 1) / 2)).first()[0] or 1
    dealt = dealt.select("label", "low", "high", "block", "node", "copies", "embedding")
    dealt = dealt.repartition(int(min(n_pairs, MOST_TASKS)), "label", "low", "high")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return compare_blocks(rows, least_cosine)

    found = reusable(dealt.groupBy("label", "low", "high").applyInPandas(compare, "node long, links long, root long"), "links")
    roots = connected(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    summed = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    named = distinct.join(summed, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = reusable(named.select("label", "embedding", "least", "n_links", "root"), "named")
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = reusable(named.join(names, "root").select("label", "embedding", "n_links", "component_id"), "named")
    joined = rows.join(named, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
