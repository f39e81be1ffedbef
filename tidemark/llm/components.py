"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import reusable


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: node, root.

    Both columns are long and not null. Every round takes for each node the smallest root among
    its neighbours, then replaces roots by the roots of these, so long chains shorten quickly.
    Minimums are combined before each shuffle, joins may split a node with many links, and each
    round is written to the shared folder, so a lost executor costs no more than a round.
    """
    both = reusable(links.where("a <> b").selectExpr("inline(array(struct(a, b), struct(b as a, a as b)))").distinct(), "links")
    roots = reusable(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).select(F.col("a").alias("node"), "root")
        near = reusable(near.unionByName(roots).groupBy("node").agg(F.min("root").alias("root")), "roots")
        of_root = near.select(F.col("node").alias("root"), F.col("root").alias("further"))
        jumped = near.join(of_root, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
        jumped = reusable(jumped, "roots")
        changed = jumped.join(roots.withColumnRenamed("root", "old"), "node").where("root <> old")
        if changed.isEmpty():
            return jumped
        roots = jumped
