"""Near-duplicates by SimHash fingerprints, compared as vertical bit planes.

A fingerprint has 64 bits; a bit is set if more than half of the document's
shingle hashes have it. Fingerprints link if they differ in at most RADIUS = 2 bits.
Two such fingerprints agree in at least two of four 16-bit quarters, so each is
filed under its six pairs of quarters. Fingerprints filed together are compared in
blocks of 64: bit b of all 64 is one word, and one XOR gives bit b of 64
differences. Carry-save counters add up the planes for all pairs, and a batch of
blocks is abandoned once all its pairs exceed the radius.

Equal fingerprints are compared once, however many documents have them. A crowded
file (over CROWD different fingerprints) is not compared in one task. There, each
fingerprint is also filed under everything one bit away from it: those that share
such a neighbour differ in at most two bits, and all links within two bits arise so.

Null and empty texts have no shingles, so the fingerprint zero, which links like any
other. Repeated doc_ids are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.frames import parts, table
from shelfwise.sources.workspace import materialize

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
CROWD = 4096
FILED_TOGETHER = 100_000
BLOCK_PAIRS = 2048
ONE, FULL = np.uint64(1), np.uint64(2**64 - 1)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of `words` words, A-Z in lower case, joined by blanks; a shorter text is one run."""
    split = text.encode().lower().split()
    if len(split) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(split), SEED)] if split else []
    join, digest = b" ".join, xxhash.xxh64_intdigest
    return [digest(join(run), SEED) for run in zip(*[split[i:] for i in range(words)], strict=False)]


def majority(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        some = hashes[i : i + (1 << 16)]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint, as a signed 64-bit number, of every document."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority(np.array(shingle_hashes(t.as_py() or "", words), np.uint64)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(fold, "doc_id long, fingerprint long")


def planes(block: np.ndarray) -> np.ndarray:
    """Turn blocks of 64 fingerprints into 64 planes: bit i of plane b is bit b of fingerprint i."""
    bits = np.unpackbits(block.view(np.uint8).reshape(*block.shape, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")).view(np.uint64)[..., 0]


def within_radius(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For blocks of 64 fingerprints, a word for each left one: bit i says if right fingerprint i is within two bits."""
    vertical = planes(right)
    ones, twos, over = (np.zeros_like(left) for _ in range(3))
    for b in range(64):
        differs = vertical[:, b, None] ^ (FULL * ((left >> np.uint64(b)) & ONE))
        carry = ones & differs
        ones ^= differs
        over |= twos & (carry | ones)
        twos |= carry
        if b % 8 == 7 and (over == FULL).all():
            break
    return ~over


def linked(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Pairs of different fingerprints within the radius, among those that share a key."""
    order = np.lexsort((values, keys))
    values, keys = values[order], keys[order]
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    crowded = np.repeat(np.diff(edge) > 1, np.diff(edge))
    values, keys = values[crowded], keys[crowded]
    if not len(values):
        return np.zeros((0, 2), np.int64)
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    first, last = edge[:-1] // 64, (edge[1:] - 1) // 64
    spans = np.unique(np.column_stack([first, last]), axis=0)
    blocks = np.resize(values, -(-len(values) // 64) * 64).view(np.uint64).reshape(-1, 64)
    found = []

    def compare(pairs: list[tuple[int, int]]) -> None:
        a, b = np.array(pairs).T
        near = within_radius(blocks[a], blocks[b])
        p, i = np.nonzero(near)
        bits = np.unpackbits(near[p, i].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, j = np.nonzero(bits)
        found.append(np.column_stack([blocks[a[p[row]], i[row]], blocks[b[p[row]], j]]).view(np.int64))

    waiting: list[tuple[int, int]] = []
    for pair in dict.fromkeys((i, j) for a, b in spans.tolist() for i in range(a, b + 1) for j in range(i, b + 1)):
        waiting.append(pair)
        if len(waiting) == BLOCK_PAIRS:
            compare(waiting)
            waiting = []
    if waiting:
        compare(waiting)
    out = np.concatenate(found)
    return np.unique(out[out[:, 0] != out[:, 1]], axis=0)


def links(different: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join all different fingerprints within the radius, directly or by way of others."""
    quarter = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = [
        (F.lit(n).cast("long") * (1 << 32) + quarter[i] * (1 << 16) + quarter[j]) for n, (i, j) in enumerate(combinations(range(4), 2))
    ]
    filed = different.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    crowds = materialize(filed.groupBy("key").count().where(F.col("count") > crowd).select("key"))
    groups = parts(6 * different.count(), FILED_TOGETHER)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked(pdf["fingerprint"].to_numpy(), pdf["key"].to_numpy()), columns=["a", "b"])

    apart = (
        filed.join(crowds, "key", "left_anti")
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)))
        .applyInPandas(compare, "a long, b long")
    )
    crowded = filed.join(crowds, "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {b})") for b in range(64)])
    near = crowded.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("near"))
    centres = near.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return apart.union(near.join(centres, "near").where("fingerprint != b").select("fingerprint", "b"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document; a component is named by its smallest doc_id."""
    marked = materialize(fingerprints(docs, words))
    different = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = different.join(components(links(different)), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    roots = materialize(roots)
    names = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(roots.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document of the corpus."""
    return near_duplicates(table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
