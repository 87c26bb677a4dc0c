"""Shards of nearly equal bytes, by Karmarkar-Karp differencing of indivisible groups.

Documents with equal texts form a group and stay together. A partial partition
spreads some groups over the shards' slots. Again and again, the two partial
partitions with the largest spread between their fullest and emptiest slot are
laid over each other in opposite order, so that their differences cancel.

Groups are differenced in blocks of bounded size, each in one task. A block leaves
only its slots' sums; those are differenced in the same way, block by block, until
one partition of everything remains.

A group too large to be offset within one block is kept out of the blocks. Such groups
are placed first, by themselves. Each block then starts from its part of what they put
on every shard, and fills the gaps between them.

Null texts count as empty ones. Repeated doc_ids are placed row by row. An empty
table gives an empty result. A group larger than a shard's fair share fills a
shard alone, as it can't be divided.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.frames import numbered, parts, table, text_bytes
from shelfwise.sources.workspace import materialize

SHARDS = 40
ROW_OVERHEAD = 16
BLOCK_GROUPS = 20_000
BLOCKS_AT_ONCE = 500


def difference(sizes: np.ndarray) -> np.ndarray:
    """Lay partial partitions over each other; sizes[i, s] is what partition i holds in slot s.

    Returns the final slot of each partition's slots. Partitions of one group hold
    it in their first slot.
    """
    n, k = sizes.shape
    order = np.argsort(-sizes, axis=1, kind="stable")
    sums = list(np.take_along_axis(sizes, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        new = np.argsort(-total, kind="stable")
        merged.append((a, b, new))
        sums[a] = sums[b] = None
        sums.append(total[new])
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    final = np.empty((len(sums), k), np.int16)
    final[-1] = np.arange(k)
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, new = merged[node - n]
        final[a, new] = final[node]
        final[b, k - 1 - new] = final[node]
    out = np.empty((n, k), np.int16)
    np.put_along_axis(out, order, final[:n], axis=1)
    return out


def assign_groups(groups: DataFrame, shards: int, block_groups: int = BLOCK_GROUPS, blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """Add `shard` to groups with the columns `digest` and `bytes`, a stored table."""
    block_groups = max(block_groups, 2 * shards)  # so that fewer than all groups are large
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    n_blocks = parts(count, block_groups)
    is_large = F.col("bytes") > (total / shards / n_blocks if n_blocks > 1 else total)
    large, groups = groups.where(is_large), groups.where(~is_large)
    loads = np.zeros(shards)
    if not large.isEmpty():
        large = materialize(large)
        apart = materialize(assign_groups(large, shards, block_groups, blocks_at_once))
        for r in apart.join(large, "digest").groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():
            loads[r.shard] = r.bytes
    remaining = total - loads.sum()

    def place_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("digest", ignore_index=True)
        sizes = np.zeros((len(pdf) + 1, shards), np.int64)
        sizes[:-1, 0] = pdf["bytes"]
        sizes[-1] = loads * (pdf["bytes"].sum() / max(remaining, 1))
        slots = difference(sizes)
        return pdf.assign(slot=np.argsort(slots[-1])[slots[:-1, 0]].astype("int32"))  # the loads stay on their shards

    def join_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = np.unique(pdf["block"])
        sizes = np.zeros((len(blocks), shards), np.int64)
        sizes[np.searchsorted(blocks, pdf["block"]), pdf["slot"]] = pdf["bytes"]
        return pd.DataFrame({
            "block": np.repeat(blocks, shards), "slot": np.tile(np.arange(shards, dtype="int32"), len(blocks)),
            "parent": np.repeat(blocks // blocks_at_once, shards), "above": difference(sizes).ravel().astype("int32"),
            "bytes": sizes.ravel(),
        })

    placed = materialize(
        groups.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
        .groupBy("block")
        .applyInPandas(place_groups, "digest binary, bytes long, block long, slot int")
    )
    if loads.any():
        return placed.select("digest", F.col("slot").alias("shard")).union(apart.select("digest", "shard"))
    sums = placed.groupBy("block", "slot").agg(F.sum("bytes").alias("bytes"))
    while n_blocks > 1:
        level = materialize(
            sums.groupBy(F.floor(F.col("block") / blocks_at_once)).applyInPandas(
                join_blocks, "block long, slot int, parent long, above int, bytes long"
            )
        )
        placed = placed.join(level.select("block", "slot", "parent", "above"), ["block", "slot"]).select(
            "digest", F.col("parent").alias("block"), F.col("above").alias("slot")
        )
        sums = level.groupBy(F.col("parent").alias("block"), F.col("above").alias("slot")).agg(F.sum("bytes").alias("bytes"))
        n_blocks = parts(n_blocks, blocks_at_once)
    return placed.select("digest", F.col("slot").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document; slots count from 0 in each shard."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (text_bytes() + ROW_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = materialize(rows)
    groups = materialize(rows.groupBy("digest").agg(F.sum("size").alias("bytes")))
    placed = materialize(rows.join(assign_groups(groups, shards), "digest").select("doc_id", "size", "text_crc32", "shard"))
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document of the corpus, balanced by bytes."""
    return shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
