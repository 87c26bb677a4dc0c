"""Removal of repeated passages by a distributed merge sort of suffixes.

Each byte goes that a string of SPAN bytes covers which also starts in a document
with a smaller doc_id. Two equal strings of that length agree on the position of
their lowest GRAM hash, so it is enough to sort the suffixes at such anchors:

1. Tasks pack whole documents into chunks, and list the hashes at their anchors.
   Anchors whose hash occurs once in the corpus can't lie in a repeated string.
2. Each chunk sorts the suffixes at its other anchors, cut at SPAN bytes. It sends
   them in runs, one for each range of hashes, front-coded: a suffix is the length
   of the prefix that it shares with its predecessor, and the bytes after it.
3. A loser tree merges the runs of a range. It compares suffixes by the length of
   the prefix that they share with the last one sent, and reads on from there only
   where the lengths are equal, so that no known prefix is compared again. The
   shared prefixes, and the bytes that stand before the anchors, tell which strings
   are equal, and the smallest doc_id of each.
4. The repeated spans go back to the chunks, which cut them out.

Equal suffixes of one chunk are settled there, so that a passage which most documents
share reaches its range once for each chunk. Null texts count as empty. A null
doc_id counts as the largest. Documents with equal doc_ids don't remove each other's
text. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.frames import parts, table, text_bytes
from shelfwise.llm.packed import pack, unpack
from shelfwise.llm.text import MULTIPLIER, is_among, mixed
from shelfwise.sources.workspace import materialize

SPAN, GRAM = 50, 24
BEFORE = SPAN - GRAM
CHUNK_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
#: Listed hashes have so many bits more than the corpus has bytes; a chance match costs work, not a wrong result.
SPARE_BITS = 12
SLICE_BYTES = 1 << 18
NO_ID = np.iinfo(np.int64).max


def slide(x: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The lowest or highest value of every window of `width` values."""
    done = 1
    while 2 * done <= width:
        x, done = choose(x[:-done], x[done:]), 2 * done
    return choose(x[: len(x) - width + done], x[width - done :]) if width > done else x


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM = 16 + 8 bytes from each position on."""
    h, done = mixed(data + np.uint64(1)), 1
    while done < 16:
        eight = h
        h, done = h[:-done] * MULTIPLIER + (h[done:] ^ (h[done:] >> np.uint64(29))), 2 * done
    return mixed(h[: len(data) - GRAM + 1] * MULTIPLIER + eight[16 : 16 + len(data) - GRAM + 1])


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes that are the lowest of some window of SPAN bytes inside one document."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        start, some = bounds[first], data[bounds[first] : bounds[last]]
        if len(some) >= SPAN:
            h = gram_hashes(some)
            lowest = slide(h, BEFORE + 1, np.minimum)
            for end in bounds[first + 1 : last] - start:  # windows across a border don't count
                lowest[max(0, end - SPAN + 1) : end] = 0
            around = np.zeros(len(lowest) + 2 * BEFORE, np.uint64)
            around[BEFORE : BEFORE + len(lowest)] = lowest
            at = np.flatnonzero(h == slide(around, BEFORE + 1, np.maximum))
            found.append((at + start, h[at]))
        first = last
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of whole documents: their texts in one, their lengths, their ids, and what they carry along."""
    task, chunk, texts, ids, carried, size = TaskContext.get().partitionId(), 0, [], [], [], 0

    def packed() -> pa.RecordBatch:
        data = pack(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64), level=6)
        more = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays(carried))
        columns = [pa.array([(task << 24) + chunk]), pa.array([data], pa.binary()), pa.array([ids], pa.list_(pa.int64())), more]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "data", "ids", "carried"])

    for batch in batches:
        sent = 0
        for row, (i, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True), 1):
            texts.append((text or "").encode())
            ids.append(i)
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                carried.append(batch.column("carried").slice(sent, row - sent))
                yield packed()
                chunk, texts, ids, carried, size, sent = chunk + 1, [], [], [], 0, row
        carried.append(batch.column("carried").slice(sent))
    if ids:
        yield packed()


def read_chunk(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    text, lengths = unpack(data, np.uint8, np.int64)
    return text, np.concatenate([[0], np.cumsum(lengths)])


def by_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash. Anchors have low hashes, which fill the ranges evenly once they are mixed again."""
    return ((mixed(hashes) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def front_coded(right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted suffixes, the length of each prefix shared with the predecessor, and all other bytes."""
    differs = np.ones((len(right), SPAN + 1), bool)
    differs[1:, :SPAN] = right[1:] != right[:-1]
    shared = differs.argmax(axis=1)
    return shared.astype(np.uint8), right[np.arange(SPAN) >= shared[:, None]]


def sorted_runs(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, repeated: np.ndarray, drop: np.uint64, ranges: int) -> Iterator[tuple]:
    """For each range: the run of this chunk's suffixes, and the spans that the chunk settles by itself."""
    at, hashes = anchors(data, bounds)
    chosen = is_among(hashes >> drop, repeated)
    at, hashes = at[chosen], hashes[chosen]
    row = np.searchsorted(bounds, at, "right") - 1
    after = np.minimum(bounds[row + 1] - at, SPAN)
    before = np.minimum(at - bounds[row], BEFORE)
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(SPAN, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + SPAN)[at]
    right = around[:, BEFORE:] * (np.arange(SPAN) < after[:, None])
    left = around[:, BEFORE - 1 :: -1] * (np.arange(BEFORE) < before[:, None])
    whole = np.ascontiguousarray(np.column_stack([right, left, after, before]), np.uint8)
    part = by_range(hashes, ranges)
    order = np.lexsort((ids[row], whole.view(f"S{whole.shape[1]}").ravel(), part))
    part, whole, row, at = part[order], whole[order], row[order], at[order] - bounds[row[order]]
    new = np.ones(len(at), bool)
    new[1:] = (whole[1:] != whole[:-1]).any(axis=1) | (part[1:] != part[:-1])
    smallest = ids[row][np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    settled = ids[row] > smallest
    cuts = np.searchsorted(part, np.arange(ranges + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        here = np.arange(cuts[p], cuts[p + 1])
        done, kept = here[settled[here]], here[~settled[here]]
        after, before = whole[done, -2].astype(np.int64), whole[done, -1].astype(np.int64)
        spans = np.column_stack([row[done], at[done] - before, at[done] + after])[before + after >= SPAN]
        shared, rest = front_coded(whole[kept, :SPAN])
        beside = np.column_stack([whole[kept, -3 : SPAN - 1 : -1], whole[kept, -2:]])  # in the text's order, as that compresses better
        run = [shared, rest, beside.ravel(), row[kept].astype(np.int32), at[kept].astype(np.int32), ids[row[kept]]]
        yield p, pack(*run, spans.astype(np.int32).ravel())


def read_suffixes(shared: np.ndarray, rest: np.ndarray) -> list[bytes]:
    data, out, last, at = rest.tobytes(), [], b"", 0
    for n in shared.tolist():
        last = last[:n] + data[at : at + SPAN - n]
        at += SPAN - n
        out.append(last)
    return out


def merge(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs: the run of each suffix in turn, and the prefix it shares with the one before.

    `known[r]` is the prefix that the head of run r shares with the last suffix sent.
    The head with the longer one comes first; only equal ones are read on.
    """
    width = 1 << max(1, (len(runs) - 1).bit_length())
    heads = [iter(r) for r in runs]
    known_next = [iter(s) for s in shared]
    head = [next(h, None) for h in heads] + [None] * (width - len(runs))
    known = [0] * width
    for s in known_next:
        next(s, None)
    for r in range(width):
        if head[r] is None:
            known[r] = -1

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; notes the loser's prefix shared with the winner."""
        x, y = known[a], known[b]
        if x > y:
            return a, b
        if x < y:
            return b, a
        if x < 0 or x == SPAN:
            return a, b
        p, q = head[a][x:], head[b][x:]
        if p == q:
            known[b] = SPAN
            return a, b
        same = len(p) - ((int.from_bytes(p) ^ int.from_bytes(q)).bit_length() + 7) // 8
        if p < q:
            known[b] = x + same
            return a, b
        known[a] = x + same
        return b, a

    losers = [0] * width
    winners = [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best, order, prefixes = winners[1], [], []
    while known[best] >= 0:
        order.append(best)
        prefixes.append(known[best])
        head[best] = next(heads[best], None)
        known[best] = next(known_next[best]) if head[best] is not None else -1
        node = (best + width) >> 1
        while node:
            other = losers[node]
            if known[other] != known[best]:
                if known[other] > known[best]:
                    losers[node], best = best, other
            else:
                best, losers[node] = play(best, other)
            node >>= 1
    return order, prefixes


def repeats(prefixes: np.ndarray, left: np.ndarray, after: np.ndarray, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes: the bytes before and after each anchor that a smaller document repeats; 0 and 0 if none.

    A string of SPAN bytes that starts `back` bytes before its anchor equals another
    one if the suffixes share SPAN - back bytes and the `back` bytes before agree.
    """
    n = len(ids)
    most, least = np.full(n, -1), np.full(n, SPAN)
    group = np.cumsum(prefixes < GRAM)
    size = np.bincount(group)[group] if n else group
    rows = np.flatnonzero(size > 1)
    behind = np.zeros(len(rows), np.uint64)
    for back in range(BEFORE + 1):
        if back:
            behind = mixed(behind * MULTIPLIER + left[rows, back - 1] + np.uint64(1))
        same = np.cumsum(prefixes < SPAN - back)[rows].astype(np.uint64)
        fits = np.flatnonzero((after[rows] >= SPAN - back) & (before[rows] >= back))
        key = (behind + same * MULTIPLIER)[fits]
        order = np.argsort(key)
        first = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(fits) else order
        if not len(fits):
            continue
        own = ids[rows[fits[order]]]
        lowest = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(own))))
        hit = rows[fits[order[own > lowest]]]
        most[hit] = back
        least[hit] = np.minimum(least[hit], back)
    return np.where(most >= 0, most, 0), np.where(most >= 0, SPAN - least, 0)


def find_spans(packed: DataFrame, total: int) -> DataFrame:
    """chunk and spans of the repeated passages in packed documents."""
    ranges = parts(total, RANGE_BYTES)
    drop = np.uint64(max(0, 64 - SPARE_BITS - total.bit_length()))

    def list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column("chunk").to_pylist(), batch.column("data"), strict=True):
                hashes = np.sort(anchors(*read_chunk(data.as_py()))[1] >> drop)
                hashes = hashes[np.concatenate([[True, True], hashes[2:] != hashes[:-2]])[: len(hashes)]]  # two are enough
                part = by_range(hashes, ranges)
                order = np.argsort(part, kind="stable")
                pieces = np.split(hashes[order], np.searchsorted(part[order], np.arange(1, ranges)))
                some = [(p, pack(np.diff(h, prepend=h[:1] * 0))) for p, h in enumerate(pieces) if len(h)]
                columns = [[p for p, _ in some], [chunk] * len(some), [h for _, h in some]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary()), strict=True)], ["range", "of", "hashes"]
                )

    def find_repeated(pdf: pd.DataFrame) -> pd.DataFrame:
        every = [np.cumsum(unpack(h, np.uint64)[0]) for h in pdf["hashes"]]
        ordered = np.sort(np.concatenate(every))
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        return pd.DataFrame({"of": pdf["of"], "hashes": [pack(np.unique(h[is_among(h, twice)])) for h in every]})

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                repeated = np.sort(np.concatenate([unpack(h, np.uint64)[0] for h in chunk["repeated"]]))
                ids = np.array([NO_ID if i is None else i for i in chunk["ids"]], np.int64)
                for p, run in sorted_runs(*read_chunk(chunk["data"]), ids, repeated, drop, ranges):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([p], pa.int32()), pa.array([chunk["chunk"]]), pa.array([run], pa.binary())], ["range", "of", "run"]
                    )

    def merge_runs(pdf: pd.DataFrame) -> pd.DataFrame:
        kinds = (np.uint8, np.uint8, np.uint8, np.int32, np.int32, np.int64, np.int32)
        runs = [unpack(r, *kinds) for r in pdf["run"]]
        order, prefixes = merge([read_suffixes(r[0], r[1]) for r in runs], [r[0].tolist() for r in runs])
        order = np.array(order, np.int64)
        starts = np.concatenate([[0], np.cumsum([len(r[0]) for r in runs])])
        back = np.argsort(order, kind="stable")  # the merged place of each suffix, run by run
        place = np.empty(len(order), np.int64)
        place[back] = np.arange(len(order))
        beside, row, at, ids = (np.concatenate([r[i] for r in runs]) for i in range(2, 6))
        beside, row, at, ids = beside.reshape(-1, BEFORE + 2)[place], row[place], at[place], ids[place]
        before, after = repeats(np.array(prefixes, np.int64), beside[:, BEFORE - 1 :: -1], beside[:, -2], beside[:, -1], ids)
        spans = np.column_stack([row, at - before, at + after]).astype(np.int32)
        out = []
        for r, first, last in zip(runs, starts[:-1], starts[1:], strict=True):
            mine = back[first:last]
            found = np.concatenate([spans[mine][after[mine] > 0], r[6].reshape(-1, 3)])
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            out.append(pack(*found.T.copy()))
        return pd.DataFrame({"of": pdf["of"], "spans": out})

    repeated = (
        packed.select("chunk", "data").mapInArrow(list_hashes, "range int, of long, hashes binary")
        .groupBy("range").applyInPandas(find_repeated, "of long, hashes binary")
        .groupBy("of").agg(F.collect_list("hashes").alias("repeated"))
    )
    return (
        packed.select("chunk", "data", "ids").join(repeated, F.col("chunk") == F.col("of")).drop("of")
        .mapInArrow(send_runs, "range int, of long, run binary")
        .groupBy("range").applyInPandas(merge_runs, "of long, spans binary")
        .groupBy("of").agg(F.collect_list("spans").alias("spans"))
    )


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Rows of document, start and end without overlaps or touching ends, in order."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 2] + (spans[:, 0] << 40))
    new = np.concatenate([[True], spans[1:, 1] + (spans[1:, 0] << 40) > reach[:-1]])
    first = np.flatnonzero(new)
    return np.column_stack([spans[first, 0], spans[first, 1], np.maximum.reduceat(spans[:, 2], first)])


def remove_repeats(docs: DataFrame, carried: Column | None = None) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept`, the remaining bytes, of every document.

    `carried` is a value of any type for each document that comes out beside its row.
    """
    more = F.lit(None).cast("string") if carried is None else carried
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), more.alias("carried"))
    kind = rows.schema["carried"].dataType
    total = rows.agg(F.coalesce(F.sum(text_bytes()), F.lit(0))).first()[0]
    chunks = T.StructType().add("chunk", T.LongType()).add("data", T.BinaryType()).add("ids", T.ArrayType(T.LongType()))
    packed = materialize(rows.mapInArrow(pack_documents, chunks.add("carried", T.ArrayType(kind))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in enumerate(batch.select(["data", "ids", "spans"]).to_pylist()):
                data, bounds = read_chunk(chunk["data"])
                found = [np.stack(unpack(s, np.int32, np.int32, np.int32), axis=1) for s in chunk["spans"] or []]
                spans = joined_spans(np.concatenate([np.zeros((0, 3), np.int64), *found]).astype(np.int64))
                n = len(bounds) - 1
                edges = np.zeros(len(data) + 1, np.int8)
                np.add.at(edges, bounds[spans[:, 0]] + spans[:, 1], 1)
                np.add.at(edges, bounds[spans[:, 0]] + spans[:, 2], -1)
                keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
                removed = np.bincount(spans[:, 0], spans[:, 2] - spans[:, 1], n).astype(np.int64)
                left = data[keep].tobytes()
                ends = np.cumsum(np.diff(bounds) - removed).tolist()
                kept = [left[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                columns = [chunk["ids"], np.diff(bounds), removed, np.bincount(spans[:, 0], minlength=n)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.array(kept, pa.binary()), batch.column("carried")[row].values],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "carried"],
                )

    documents = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")])
    return (
        packed.join(find_spans(packed, total), F.col("chunk") == F.col("of"), "left").select("data", "ids", "carried", "spans")
        .mapInArrow(cut, documents.add("kept", T.BinaryType()).add("carried", kind))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
