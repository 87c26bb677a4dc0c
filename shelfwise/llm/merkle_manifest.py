"""A Merkle manifest of a document table: one root hash that vouches for every row.

Each document is a leaf. Leaves of one source, in order of doc_id, form a tree: every
FANOUT consecutive nodes become their joint hash until one is left. The sources'
roots, in order of the source, form a tree in the same way, whose root is that of the
manifest. A document's proof is its siblings on the way up; with them, anyone who
knows the root can tell whether the document has changed.

Trees are cut into blocks of HEIGHT levels, each built by one task. The roots of a
tree's blocks are the leaves of its next level of blocks. A block stores its hashes
in van Emde Boas order: the upper half of its levels first, then each subtree below,
all cut in half again in the same way. So the nodes near a path lie close together,
however large a page or cache line is.

Nulls have their own mark in a leaf. A null source comes first, and null doc_ids come
first within a source. Documents with equal doc_ids are ordered by their hashes, and
equal rows are leaves of their own. An empty table has no root and gives no rows.
Columns outside FIELDS play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import parts
from shelfwise.sources.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT, HEIGHT = 3, 8
PIECE_ROWS = 50_000
STEPS = "array<struct<left string, right string>>"


def joint_hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def leaf(**replaced: Column) -> Column:
    """The hash of a document's FIELDS, each after its length in bytes; some may be replaced."""
    values = [replaced.get(c, F.col(c)).cast("string") for c in FIELDS]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where a tree of so many levels stores its nodes at a depth, the root's being 0."""
    at = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        subtree, index = np.divmod(index, FANOUT**depth)
        at += nodes_in(upper) + subtree * nodes_in(levels)
    return at


class Block:
    """A tree of at most HEIGHT levels above its leaves, in van Emde Boas order."""

    def __init__(self, height: int, leaves: int, stored: bytes | None = None):
        self.sizes = [leaves]
        for _ in range(height):
            self.sizes.append(-(-self.sizes[-1] // FANOUT))
        self.at = [address(height + 1, height - i, np.arange(n)) for i, n in enumerate(self.sizes)]
        self.nodes = np.zeros(nodes_in(height + 1), "S64") if stored is None else np.frombuffer(stored, "S64")

    @classmethod
    def build(cls, height: int, leaves: list[str]) -> Block:
        out = cls(height, len(leaves))
        out.nodes[out.at[0]] = leaves
        for below, above in zip(out.at, out.at[1:]):
            children = out.nodes[below].astype(str).tolist()
            out.nodes[above] = [joint_hash(children[i : i + FANOUT]) for i in range(0, len(children), FANOUT)]
        return out

    def paths(self) -> Iterator[tuple[str, list[tuple[str, str]]]]:
        """Each leaf, and the siblings to its left and right at every level on the way up."""
        levels = [self.nodes[at].astype(str).tolist() for at in self.at]
        for i, node in enumerate(levels[0]):
            steps = []
            for level in levels[:-1]:
                run, i = i - i % FANOUT, i
                steps.append(("".join(level[run:i]), "".join(level[i + 1 : run + FANOUT])))
                i //= FANOUT
            yield node, steps


def numbered_in_order(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`place` of the nodes of each tree from 0 on; a large tree is numbered by many tasks.

    `nodes` must be a stored table.
    """
    pieces = parts(nodes.count(), PIECE_ROWS)
    dealt = materialize(nodes.repartitionByRange(pieces, "tree", *order).withColumn("_piece", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("tree", "_piece").agg(F.count("*").alias("_n")).select(
        "tree", "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("tree", "_piece").orderBy(*order)) - 1
    return dealt.withColumn("_within", within).join(before, ["tree", "_piece"]).select(
        *nodes.columns, (F.col("_before") + F.col("_within")).alias("place")
    )


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {FANOUT**HEIGHT}"))


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks of all trees over `nodes` (tree, place, node), lowest level first."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        leaves = pdf.sort_values("place")["node"].tolist()
        first = pdf.iloc[0]
        full = first["block"] > 0 or len(leaves) == FANOUT**HEIGHT
        height = HEIGHT if full else next(h for h in range(HEIGHT + 1) if FANOUT**h >= len(leaves))
        block = Block.build(height, leaves)
        row = [first["tree"], first["block"], height, len(leaves), block.nodes.tobytes(), block.nodes[0].decode()]
        return pd.DataFrame([row], columns=["tree", "block", "height", "leaves", "nodes", "root"])

    levels = []
    while True:
        blocks = in_blocks(nodes).select("tree", "block", "place", "node").groupBy("tree", "block")
        levels.append(materialize(blocks.applyInPandas(build, "tree string, block long, height int, leaves int, nodes binary, root string")))
        if not levels[-1].agg(F.max("block")).first()[0]:
            return levels
        nodes = levels[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("node"))


def steps_above(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """tree, place, node and steps of the leaves of the given levels; `roots` has the steps above each tree."""

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                above = [(s["left"], s["right"]) for s in r.steps]
                rows = [(r.tree, r.first + i, node, steps + above) for i, (node, steps) in enumerate(Block(r.height, r.leaves, r.nodes).paths())]
                yield pd.DataFrame(rows, columns=["tree", "place", "node", "steps"])

    above = roots.select("tree", F.lit(0).cast("long").alias("block"), "steps")
    for blocks in reversed(levels):
        opened = blocks.join(above, ["tree", "block"]).withColumn("first", F.col("block") * FANOUT**HEIGHT)
        leaves = opened.mapInPandas(unfold, f"tree string, place long, node string, steps {STEPS}")
        above = leaves.withColumnRenamed("place", "block")
    return leaves


def audit(docs: DataFrame, received: Column) -> DataFrame:
    """Build the manifest of `docs`, and check against it the texts that came back from elsewhere.

    `received` is the text of each document as it came back. The result has doc_id, leaf,
    subroot (its source's), root, proof_sha256 (hash of all siblings on the way up),
    folded_root (what the received document and the siblings give) and verified.
    """
    # A mark before each source keeps the order of the names and puts null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = materialize(
        docs.select("doc_id", tree.alias("tree"), leaf().alias("node"), leaf(text=received).alias("received"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    rows = in_blocks(materialize(numbered_in_order(leaves, ["doc_id", "node", "row"])))
    levels = build_trees(rows)
    tops = levels[-1].select("tree", "root")
    sources = materialize(numbered_in_order(tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("node")), ["of"]))
    upper = build_trees(sources)
    root = (upper[-1].first() or {"root": None})["root"]
    top = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(STEPS).alias("steps"))
    above = steps_above(upper, top).join(sources.select("place", "of"), "place").select(F.col("of").alias("tree"), "steps", "node")
    subroots = above.select("tree", F.col("node").alias("subroot"))
    if len(levels) > 1:
        above = steps_above(levels[1:], above).select("tree", F.col("place").alias("block"), "steps")
    else:
        above = above.select("tree", F.lit(0).cast("long").alias("block"), "steps")
    blocks = levels[0].join(above, ["tree", "block"]).join(subroots, "tree")

    def check(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        held = block.iloc[0]
        above = [(s["left"], s["right"]) for s in held["steps"]]
        rows = rows.sort_values("place")
        found = []
        for received, (node, steps) in zip(rows["received"], Block(held["height"], held["leaves"], held["nodes"]).paths(), strict=True):
            steps += above
            folded = reduce(lambda below, s: joint_hash([s[0], below, s[1]]), steps, received)
            found.append((node, joint_hash([x for s in steps for x in s]), folded))
        out = pd.DataFrame(found, columns=["leaf", "proof_sha256", "folded_root"])
        return out.assign(doc_id=rows["doc_id"].array, subroot=held["subroot"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string"
    checked = rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(check, schema)
    return checked.select(
        "doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
