"""Byte-level BPE encoding and decoding of whole corpora.

Texts are split into pieces by the usual pattern (contractions, letters, numbers,
other characters, white space), found from the character classes of many texts at
once. Every distinct piece is encoded once per worker: a segment tree over its byte
positions keeps the leftmost pair of the lowest rank at its root. A merge changes
the pairs of the live neighbours only, so it updates three leaves and the nodes
above them. The trees of many pieces advance together as rows of one array; very long
pieces have a tree each.

Null texts count as empty ones: no tokens. Repeated doc_ids give a row each; other
columns are ignored. Texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.frames import table, tokenizer_file
from shelfwise.llm.text import Numbering, Texts, slices

#: Ends of contractions that the pattern splits off, such as 's in "it's".
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)
NONE = np.iinfo(np.int64).max
KEPT_PIECES = 1_500_000
#: Byte positions in the trees that advance together.
CELLS = 1 << 16
#: Longer words are encoded one by one.
SHARED_BYTES = 1 << 11


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            out[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return out


def pieces(texts: Texts) -> np.ndarray:
    """Starts of the pieces that the split pattern finds.

    A piece begins where the class changes, but a single blank before other
    characters belongs to them, and the last of several white-space characters
    stands apart from the rest.
    """
    codes = texts.codes
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = character_classes()[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[texts.bounds] = True
    last, first = first[1:], first[:-1]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    follows = ~last
    follows[:-1] &= ~space[1:]
    before_text = space & follows  # the last white-space character before something else
    start |= before_text
    joined = np.flatnonzero(before_text & (codes == 32)) + 1
    start[joined] = False
    for at in np.flatnonzero((codes == 39) & start & ~last):
        end = texts.bounds[np.searchsorted(texts.bounds, at, "right")]
        rest = texts.joined[at + 1 : min(at + 3, end)]
        for suffix in CONTRACTIONS:
            if rest.startswith(suffix):
                start[at + 1] = False
                if at + 1 + len(suffix) < end:
                    start[at + 1 + len(suffix)] = True
                break
    return np.flatnonzero(start)


class Vocabulary:
    """Tokens by rank, and the rank that each mergeable pair of tokens gives."""

    def __init__(self, tokens: dict[bytes, int]):
        self.size = max(tokens.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in tokens.items():
            self.tokens[rank] = token
        self.bytes = np.array([tokens[bytes([b])] for b in range(256)])
        pairs = [
            (left * self.size + right, rank)
            for token, rank in tokens.items()
            for cut in range(1, len(token))
            if (left := tokens.get(token[:cut])) is not None and (right := tokens.get(token[cut:])) is not None
        ]
        self.pairs, self.ranks = np.array(sorted(pairs) or [(-1, 0)], np.int64).T.copy()
        self.rank_of = dict(pairs)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)

    def encode(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Encode words of about equal length together: which words they are, all their ids, and how many ids each has."""
        lengths = np.array([len(w) for w in words], np.int64)
        width = 2
        while len(words) and width < 2 * max(2, lengths.max()):
            chosen = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            if width > SHARED_BYTES:
                for row in chosen:
                    ids = self._merge_long(words[row])
                    yield np.array([row]), ids, np.array([len(ids)])
                width *= 2
                continue
            step = max(1, CELLS // width)
            for i in range(0, len(chosen), step):
                rows = chosen[i : i + step]
                yield rows, *self._merge([words[r] for r in rows], lengths[rows], width)
            width *= 2

    def _merge(self, words: list[bytes], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of at most `width` bytes, a power of two, each in a row of its own.

        tree[row, 1] is the row's lowest pair as rank * width + position; the leaves
        are tree[row, width:]. `after` and `before` link the live positions.
        """
        n = len(words)
        flat = np.frombuffer(b"".join(words), np.uint8)
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][inside] = self.bytes[flat]
        after, before = (np.tile(np.arange(width + 2) + s, (n, 1)) for s in (1, -1))
        places = np.arange(width)
        tree = np.full((n, 2 * width), NONE, np.int64)
        paired = inside & (places + 1 < lengths[:, None])
        rank = self.rank(ids[:, :width][paired], ids[:, 1:][paired])
        tree[:, width:][paired] = np.where(rank == NONE, NONE, rank * width + np.nonzero(paired)[1])
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != NONE)
        while len(live):
            rank, i = np.divmod(tree[live, 1], width)
            j = after[live, i]
            k = after[live, j]
            ids[live, i], ids[live, j] = rank, -1
            after[live, i], before[live, k] = k, i
            h = before[live, i]
            tree[live, width + j] = NONE
            for left, right in ((i, k), (h, i)):
                there = (left >= 0) & (right < lengths[live])
                rows, left, right = live[there], left[there], right[there]
                rank = self.rank(ids[rows, left], ids[rows, right])
                tree[rows, width + left] = np.where(rank == NONE, NONE, rank * width + left)
            tree[live[k >= lengths[live]], width + i[k >= lengths[live]]] = NONE
            nodes = [width + i, width + j, width + np.maximum(h, 0)]
            level = width
            while level > 1:
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
                level //= 2
            live = live[tree[live, 1] != NONE]
        kept = ids[:, :width] >= 0
        return ids[:, :width][kept], kept.sum(axis=1)

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Encode one word with a tree of its own, laid out as in `_merge`."""
        n = len(word)
        width = 1 << (n - 1).bit_length()
        first = self.bytes[np.frombuffer(word, np.uint8)]
        leaves = np.full(width, NONE, np.int64)
        rank = self.rank(first[:-1], first[1:])
        leaves[: n - 1] = np.where(rank == NONE, NONE, rank * width + np.arange(n - 1))
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [NONE, *np.concatenate(levels[::-1]).tolist()]
        ids, size = first.tolist(), self.size
        after, before = list(range(1, n + 1)), list(range(-1, n))

        def put(leaf: int, left: int, right: int) -> None:
            """Store the pair that starts at a position, and pass it up as long as it changes the lowest pair."""
            there = left >= 0 and right < n
            rank = self.rank_of.get(ids[left] * size + ids[right]) if there else None
            node = width + leaf
            tree[node] = NONE if rank is None else rank * width + leaf
            while node > 1:
                lowest = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == lowest:
                    return
                tree[node] = lowest

        while tree[1] != NONE:
            rank, i = divmod(tree[1], width)
            j = after[i]
            k = after[j]
            ids[i], ids[j] = rank, -1
            after[i], before[k] = k, i
            put(j, j, n)
            put(i, i, k)
            if before[i] >= 0:
                put(before[i], before[i], i)
        found = np.array(ids, np.int64)
        return found[found >= 0]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_tokenizer(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE in a tokenizer's JSON file, whose ids rise in the order of its merges.

    The file writes bytes as printable characters: those that Latin-1 can print
    stand for themselves, and the others for the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    meaning = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {"<|endoftext|>"}
    return {bytes(meaning[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class Encoder:
    """Encodes texts, remembering the pieces that this worker has met; it forgets them all beyond KEPT_PIECES."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known = Numbering()
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def remember(self, words: list[bytes]) -> None:
        """Append the ids of new pieces, in their order."""
        lengths, flat, rows = np.zeros(len(words), np.int64), [], []
        for row, found, n in self.vocabulary.encode(words):
            lengths[row] = n
            flat.append(found)
            rows.append(np.repeat(row, n))
        order = np.argsort(np.concatenate(rows), kind="stable")
        self.ids = np.concatenate([self.ids, np.concatenate(flat)[order].astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and where each text's ids start and end."""
        starts = pieces(texts)
        ends = np.append(starts[1:], len(texts.codes))
        hashes, first, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_PIECES:
            self.forget()
        numbers, new = self.known.number(hashes)
        if new.any():
            words = [texts.joined[a:b].encode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)]
            self.remember(words)
        place = numbers[which]
        begin, length = self.starts[place], self.starts[place + 1] - self.starts[place]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], length)]
        return ids, total[np.searchsorted(starts, texts.bounds)]


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a rank file or a tokenizer's JSON file."""
    return Encoder(Vocabulary(read_tokenizer(path) if path.endswith(".json") else read_ranks(path)))


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens, the SHA-256 of the ids as decimal text, and that of the bytes they decode to."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        numbers = [b"%d" % i for i in range(coder.vocabulary.size)]
        tokens = coder.vocabulary.tokens
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                ids, bounds = coder.encode(texts)
                each = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [
                    pa.array(np.diff(bounds)),
                    pa.array([sha(b" ".join([numbers[i] for i in x])) for x in each]),
                    pa.array([sha(b"".join([tokens[i] for i in x])) for x in each]),
                ]
                doc_ids = batch.column("doc_id").slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, with the vocabulary in TOKENIZER_DIR."""
    return encode_and_decode(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
