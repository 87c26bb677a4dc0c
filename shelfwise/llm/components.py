"""Connected components of links between numbered nodes, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.workspace import materialize


def to_the_end(merged: DataFrame) -> DataFrame:
    """Replace each root by its own root until all are their own; every step doubles the way covered."""
    while True:
        further = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = merged.join(further, "root")
        if after.where("next != root").isEmpty():
            return merged
        merged = materialize(after.select("node", F.col("next").alias("root")))


def components(links: DataFrame) -> DataFrame:
    """node and root of every node in `links` (a, b); nodes have one root exactly if links join them.

    In each round every node merges into its smallest neighbour, if that is
    smaller, and further into that one's, to the end of the way. Links inside a merged
    node vanish. Each round's tables are written, so a lost executor costs no earlier
    round.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    steps = []
    while not edges.isEmpty():
        merged = to_the_end(materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root"))))
        steps.append(merged)
        left, right = (merged.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b"))
        edges = materialize(
            edges.join(left, "a").join(right, "b").where("a_root != b_root")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        out = out.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return out
