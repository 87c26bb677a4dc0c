"""Language-model scores by logistic mixing of hashed-context bit predictors.

A token is a lower-cased word or the end of a text. Two tables hold the word that most
often follows the last word, and the last two. One bit tells whether the token is the word
so foretold. If not, the token is spelled as its bytes and a closing blank, bit by bit;
spellings leave room for all words, so that chances add up to less than one.
Several predictors guess each of these bits from counts filed under a hash of their context:
the last one to five bytes, or the whole word so far.

A gated set of weights, chosen by how often the longest contexts have been seen, mixes the
guesses in the logistic domain, and an adaptive table corrects what the mixture gets wrong.
Weights and table learn online: they predict the training tokens in turn, each as if it had
been seen once less, and follow the error.

Texts come in kinds, by the language whose common words they use most. The kind is
sent once, ahead of the text, and stands before the first byte of each context that
reaches back that far. So a word's spelling costs the same wherever it stands, and is
worked out once for each different word:

1. Each task lists which words follow which in its documents, in tables of fixed size, and
   learns how far to trust them. The tables are joined in steps and sent to all tasks.
2. Each task scores the foretold tokens of its documents, and lists the words in chunks
   with a dictionary each. Spark sums the training counts of every word over all chunks.
3. Words are grouped by their first bytes. Groups count, learn and score by themselves;
   only the short contexts' counts, the weights and the correction table, all of fixed
   size, are summed over the groups.
4. The words' scores go back to the chunks, which add them up by document.

A score is the log10 probability of the whole text; `bits_per_byte` is the same as
bits for each byte of the text. Null texts count as empty: one end. Repeated doc_ids
are scored row by row, other columns are ignored, and an empty table has no scores.
Without training documents all counts are zero, and every bit costs one bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.divergence_rules import COMMON_WORDS, hashed_words
from shelfwise.llm.frames import parts, table, text_bytes
from shelfwise.llm.packed import pack, unpack
from shelfwise.llm.text import MULTIPLIER, Numbering, Texts, is_among, mixed, release_memory, slices
from shelfwise.sources.workspace import materialize, materialized

FOLDS, HELD_OUT = 5, 1
#: A byte for each kind of text.
MARKS = [b"%d" % k for k in range(len(COMMON_WORDS))]
CHUNK_WORDS = 400_000
GROUP_WORDS = 80_000
#: Characters of the texts whose words are listed at once, beside the dictionary.
LISTED_CHARS = 1 << 19
#: How many arrays one task adds up, and how often sums are summed again.
SUMMED, SUM_STEPS = 16, 5
SHARED_SLOTS = 1 << 19
OWN_SLOTS = 1 << 20
#: Contexts of up to three bytes are shared by all groups. Words are grouped by as
#: many first bytes, so from there on a group has seen all that its contexts hold.
SHARED, OWN = range(3), range(3, 6)
#: Slots of the tables of following words, after one and after two words.
FOLLOWING_SLOTS = 1 << 19
PRIOR = 0.05
GATES, FORETOLD_GATES, STEPS = 72, 24, 33
BATCH = 1 << 16
LEAST_CURVATURE = 0.001


def in_training() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS != HELD_OUT


class Tokens:
    """The tokens of some texts in order, with the text and the hash of each, and each text's kind."""

    def __init__(self, texts: Texts, common: tuple[np.ndarray, np.ndarray]):
        n = len(texts)
        starts, ends = texts.words()
        per_text = texts.count(starts)
        self.starts, self.ends = (np.insert(x, np.cumsum(per_text), texts.bounds[1:]) for x in (starts, ends))
        self.rows = rows = np.repeat(np.arange(n), per_text + 1)
        self.hashes = texts.lowered().hashes(self.starts, self.ends)
        known, kinds = common
        met = np.flatnonzero(is_among(self.hashes, known))
        of = kinds[:, np.searchsorted(known, self.hashes[met])]
        self.kind = np.argmax([np.bincount(rows[met], k, n) for k in of], axis=0)
        self.short = (self.hashes >> np.uint64(32)).astype(np.uint32)
        inside = rows[1:] == rows[:-1]
        one, two = np.zeros((2, len(rows)), np.uint64)
        one[1:] = self.hashes[:-1] * inside
        two[1:] = mixed(one[:-1] + np.uint64(1)) * inside
        shift = np.uint64(64 - (FOLLOWING_SLOTS.bit_length() - 1))
        #: Where the tables file what follows the last word, and the last two.
        self.slots = [(mixed(x) >> shift).astype(np.int64) for x in (one, one + two)]


class Following:
    """By slot: the word that most often follows, how often it did, and how often any word did."""

    def __init__(self, word: np.ndarray | None = None, hits: np.ndarray | None = None, seen: np.ndarray | None = None):
        empty = np.zeros(FOLLOWING_SLOTS, np.float32)
        self.word = empty.astype(np.uint32) if word is None else word
        self.hits, self.seen = (empty.copy() if x is None else x for x in (hits, seen))

    def add(self, slots: np.ndarray, word: np.ndarray, hits: np.ndarray, seen: np.ndarray) -> None:
        """Join in other counts for some slots. Of two different words the more frequent stays, or the greater."""
        word_here, hits_here = self.word[slots], self.hits[slots]
        stays = (hits_here > hits) | ((hits_here == hits) & (word_here > word))
        self.hits[slots] = np.where(word_here == word, hits_here + hits, np.maximum(hits_here, hits))
        self.word[slots] = np.where(stays, word_here, word)
        self.seen[slots] += seen

    def count(self, slots: np.ndarray, words: np.ndarray) -> None:
        """Count words that follow in these slots."""
        pairs, times = np.unique((slots.astype(np.uint64) << np.uint64(32)) | words, return_counts=True)
        slots, words = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
        order = np.lexsort((times, slots))
        slots, words, times = slots[order], words[order], times[order].astype(np.float32)
        last = np.flatnonzero(np.append(slots[1:] != slots[:-1], True)) if len(slots) else order
        seen = np.diff(np.cumsum(times, dtype=float)[last], prepend=0)
        self.add(slots[last], words[last], times[last], seen.astype(np.float32))

    def packed(self) -> bytes:
        return pack(self.word, self.hits, self.seen)


def foretold(tokens: Tokens, tables: list[Following], rows: np.ndarray, left_out: int) -> tuple[np.ndarray, ...]:
    """Which of some tokens had a word foretold, with the guesses of both tables, the gates, and whether it came; `left_out` sightings don't count.

    Two words foretell the next one if they have been met, else one does.
    """
    word, hits, seen = (np.stack([getattr(t, name)[slots[rows]] for t, slots in zip(tables, tokens.slots, strict=True)]) for name in ("word", "hits", "seen"))
    came = word == tokens.short[rows]
    hits, seen = np.maximum(hits - left_out * came, 0), np.maximum(seen - left_out, 0)
    long = hits[1] > 0
    some = np.flatnonzero(long | (hits[0] > 0))
    long = long[some]
    came, word, hits, seen = (x[:, some] for x in (came, word, hits, seen))
    agree = word[0] == word[1]
    hits[0] *= agree | ~long
    guess = np.log((hits + PRIOR) / (seen - hits + PRIOR)).astype(np.float32)
    guess[1] *= long
    often = np.minimum(np.log2(np.where(long, hits[1], hits[0]) + 1), 7).astype(np.int64)
    return rows[some], guess, often + 8 * (long + (long & agree)), np.where(long, came[1], came[0]).astype(np.int64)


def common_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all kinds' common words in ascending order, and for each kind which of them it has."""
    each = [np.sort(hashed_words(words.split())[0]) for words in COMMON_WORDS.values()]
    known = np.unique(np.concatenate(each))
    return known, np.stack([is_among(known, k) for k in each])


def count_following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's two tables of following words, and what its mixer has learned about them."""
    common, mixer, tables = common_hashes(), Mixer(foretold_weights()), [Following(), Following()]
    before = mixer.corrections.copy()
    for batch in batches:
        release_memory()
        done = 0
        for texts in slices(batch.column("text")):
            train = batch.column("train").slice(done, len(texts)).to_numpy(zero_copy_only=False)
            done += len(texts)
            tokens = Tokens(texts, common)
            trained = np.flatnonzero(train[tokens.rows])
            for t, slots in zip(tables, tokens.slots, strict=True):
                t.count(slots[trained], tokens.short[trained])
            for i in range(0, len(trained), BATCH):
                _, guess, gate, came = foretold(tokens, tables, trained[i : i + BATCH], 1)
                mixer.follow(guess, gate, came, np.ones(len(came)))
    found = packed_arrays(mixer.learned(before), TaskContext.get().partitionId())
    more = pd.DataFrame({"part": np.arange(3, 5, dtype=np.int32), "turn": found["turn"][:2], "data": [t.packed() for t in tables]})
    yield pa.RecordBatch.from_pandas(pd.concat([found, more]), preserve_index=False)


def byte_places(texts: Texts) -> np.ndarray:
    """Where each character, and the end, stands in the texts' UTF-8 bytes."""
    out = np.arange(len(texts.codes) + 1)
    for least in (0x80, 0x800, 0x10000):
        more = texts.codes >= least
        if not more.any():
            break
        out[1:] += np.cumsum(more)
    return out


def list_words(batches: Iterator[pa.RecordBatch], tables: list[Following], mixer: Mixer) -> Iterator[pa.RecordBatch]:
    """Rows for each chunk: its documents with the score of what was foretold and the numbers of their words, then its dictionary.

    Words begin with the mark of their text's kind; a mark alone is the end of a text.
    """
    task, chunk = TaskContext.get().partitionId(), 0
    names = ["chunk", "doc_id", "train", "n_bytes", "foretold", "tokens", "number", "word", "n"]

    def dictionary() -> pa.RecordBatch:
        n = len(words)
        empty = [pa.nulls(n, t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.binary())]
        held = [np.arange(n, dtype=np.int32), pa.array(words, pa.binary()), counts]
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, (task << 24) + chunk)), *empty, *map(pa.array, held)], names)

    common = common_hashes()
    fresh = lambda: (Numbering(), [], np.zeros(0, np.int64))
    known, words, counts = fresh()
    for batch in batches:
        release_memory()
        done = 0
        for texts in slices(batch.column("text"), LISTED_CHARS):
            n = len(texts)
            part = batch.slice(done, n)
            done += n
            train = part.column("train").to_numpy(zero_copy_only=False)
            tokens = Tokens(texts, common)
            rows, kind = tokens.rows, tokens.kind
            cost, hit = np.zeros((2, len(rows)))
            for i in range(0, len(rows), BATCH):
                some, guess, gate, came = foretold(tokens, tables, np.arange(i, min(i + BATCH, len(rows))), 0)
                cost[some], hit[some] = mixer.cost(guess, gate, came), came
            told = np.bincount(rows, cost, n)
            hashes = mixed(tokens.hashes + kind[rows].astype(np.uint64))
            hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            numbers, new = known.number(hashes)
            first = first[new]
            raw, places = texts.joined.encode().lower(), byte_places(texts)
            spans = (places[x[first]].tolist() for x in (tokens.starts, tokens.ends))
            words += [MARKS[k] + raw[a:b] for k, a, b in zip(kind[rows[first]].tolist(), *spans, strict=True)]
            every = numbers[which]
            counts = np.concatenate([counts, np.zeros(len(first), np.int64)])
            counts += np.bincount(every, train[rows], len(counts)).astype(np.int64)
            width = len(counts)
            held = np.sort(2 * (rows * width + every) + hit.astype(np.int64))
            last = np.flatnonzero(np.append(held[1:] >> 1 != held[:-1] >> 1, True))
            times, hits = np.diff(last, prepend=-1), np.diff(np.cumsum(held & 1)[last], prepend=0)
            held = held[last] >> 1
            ends_at = np.searchsorted(held, np.arange(n + 1) * width)
            numbers = held % width
            steps = np.diff(numbers, prepend=0)
            steps[ends_at[:-1]] = numbers[ends_at[:-1]]  # every text has a token, its end
            each = zip(*(np.split(x.astype(np.int32), ends_at[1:-1]) for x in (steps, times, hits)), strict=True)
            lists = pa.array([pack(*arrays) for arrays in each], pa.binary())
            empty = [pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.int64())]
            ids = pa.array(np.full(n, (task << 24) + chunk))
            yield pa.RecordBatch.from_arrays([ids, *(part.column(c) for c in ("doc_id", "train", "n_bytes")), pa.array(told), lists, *empty], names)
            if len(known) >= CHUNK_WORDS:
                yield dictionary()
                (known, words, counts), chunk = fresh(), chunk + 1
    yield dictionary()


def scaled(node: np.ndarray) -> np.ndarray:
    return node.astype(np.uint64) * MULTIPLIER


class Spelling:
    """The different beginnings of a group of spelled words, each with its last byte and how many training tokens pass it."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        texts = Texts([w.decode("latin-1") for w in words])
        at = np.delete(np.arange(len(texts.codes)), texts.bounds[:-1])  # the mark is given
        row = texts.rows(at)
        start = texts.bounds[row]
        _, first, self.which = np.unique(texts.hashes(start, at + 1), return_index=True, return_inverse=True)
        self.firsts = texts.bounds[:-1] - np.arange(len(texts))
        start, first = start[first], at[first]
        self.byte = texts.codes[first].astype(np.int64)
        self.weight = np.bincount(self.which, counts[row], len(first))
        self.depth = depth = first - start - 1
        contexts = []
        context = np.zeros(len(first), np.uint64)
        for back in range(1, 6):
            code = np.where(depth + 1 >= back, texts.codes[first - np.minimum(back, depth + 1)].astype(np.uint64) + np.uint64(1), np.uint64(0))
            context = context * np.uint64(257) + code
            contexts.append(mixed(context + np.uint64(back)))
        self.beginning = texts.hashes(start, first)
        self.scaled = [c * MULTIPLIER for c in (*contexts, self.beginning)]

    def bits(self, rows: slice | np.ndarray = slice(None)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of the 8 bits: its node among the bits so far, and its value."""
        byte = self.byte[rows]
        for shift in range(7, -1, -1):
            yield (1 << (7 - shift)) | (byte >> (shift + 1)), (byte >> shift) & 1

    def slots(self, predictor: int, slots: int, nodes: list[np.ndarray], rows: slice | np.ndarray = slice(None)) -> Iterator[np.ndarray]:
        """Where a predictor files the counts of its context and each node; nodes are scaled like contexts."""
        context, shift = self.scaled[predictor][rows], np.uint64(64 - (slots.bit_length() - 1))
        for node in nodes:
            yield ((context + node) >> shift).view(np.int64)

    def tables(self, predictors: range, slots: int) -> np.ndarray:
        """Training counts of both values of a bit, by predictor and slot."""
        rows = np.flatnonzero(self.weight)
        weight = self.weight[rows]
        out = np.empty((len(predictors), 2 * slots), np.float32)
        for counts, p in zip(out, predictors, strict=True):
            each = np.zeros(2 * slots)
            for node, bit in self.bits(rows):  # one by one, as all bits together take eight times the memory
                for at in self.slots(p, slots, [scaled(node)], rows):
                    np.add.at(each, 2 * at + bit, weight)
            counts[:] = each
        return out


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def first_weights() -> np.ndarray:
    """Trust the longest context that has been seen, and spread the trust where none has."""
    out = np.zeros((GATES, 6))
    out[:8, 1:5] = 0.3
    out[8:64, 5] = 1
    out[64:, 2] = 1
    return out


def foretold_weights() -> np.ndarray:
    return np.full((FORETOLD_GATES, 2), 0.5)


def stretched_counts(both: np.ndarray, bit: np.ndarray, left_out: int, gating: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Guesses in the logistic domain from a slot's two counts, read as one complex number, and how often the gating contexts have been seen; `left_out` sightings don't count."""
    zeros, ones = both.real.copy(), both.imag.copy()
    if left_out:
        zeros = np.maximum(zeros - (left_out * (1 - bit)).astype(np.float32), 0)
        ones = np.maximum(ones - (left_out * bit).astype(np.float32), 0)
    guess = np.log((ones + PRIOR) / (zeros + PRIOR))
    return guess, np.minimum(np.log2(zeros[gating] + ones[gating] + 1), 7).astype(np.int64)


class Mixer:
    """Gated weights, and a correction table of counts by gate and mixed guess."""

    def __init__(self, weights: np.ndarray | None = None, corrections: np.ndarray | None = None):
        self.weights = first_weights() if weights is None else weights
        levels = squash(np.linspace(-8, 8, STEPS))
        gates, inputs = self.weights.shape
        first = np.tile(np.column_stack([1 - levels, levels]), (gates, 1))
        self.corrections = first if corrections is None else first + corrections
        self.seen = np.zeros(gates)
        self.curvature = np.tile(10 * np.eye(inputs), (gates, 1, 1))

    def guesses(self, spelled: Spelling, rows: slice | np.ndarray, shared: np.ndarray, own: np.ndarray, left_out: int) -> Iterator[tuple]:
        """For each bit: a row of stretched guesses by predictor, the gates and the bits."""
        grouped = spelled.depth[rows] >= len(SHARED)
        nodes, bits = zip(*spelled.bits(rows), strict=True)
        nodes = [scaled(n) for n in nodes]
        places = [spelled.slots(p, SHARED_SLOTS if p in SHARED else OWN_SLOTS, nodes, rows) for p in (*SHARED, *OWN)]
        for bit, *at in zip(bits, *places, strict=True):
            both = np.empty((6, len(bit)), np.complex64)  # a slot's two counts are read as one number
            for out, counts, slot in zip(both, (*shared, *own), at, strict=True):
                np.take(counts.view(np.complex64), slot, out=out, mode="clip")
            both[len(SHARED) :] *= grouped
            guess, often = stretched_counts(both, bit, left_out, [2, 5])
            yield guess, np.where(grouped, often[1] * 8 + often[0], 64 + often[0]), bit

    def mix(self, guess: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed guess, stretched, and its place in the correction table."""
        x = (guess * self.weights.T.astype(np.float32)[:, gate]).sum(axis=0)
        return x, gate * STEPS + np.rint(np.clip(x, -8, 8) * 2).astype(np.int64) + STEPS // 2

    def cost(self, guess: np.ndarray, gate: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """log10 of the probability of some bits."""
        x, place = self.mix(guess, gate)
        share = self.corrections[:, 1] / self.corrections.sum(axis=1)
        one = np.clip((squash(x) + share[place]) / 2, 1e-7, 1 - 1e-7)
        return np.log10(np.where(bit == 1, one, 1 - one))

    def follow(self, guess: np.ndarray, gate: np.ndarray, bit: np.ndarray, weight: np.ndarray) -> None:
        """Predict some bits, and follow the error by an online Newton step."""
        gates = len(self.weights)
        x, place = self.mix(guess, gate)
        p = squash(x)
        order = np.argsort(gate.astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(gate, minlength=gates))
        ordered, error = guess[:, order].astype(float), (weight * (bit - p))[order]
        curve = (weight * np.maximum(p * (1 - p), LEAST_CURVATURE))[order]
        for g in np.unique(gate):
            own_rows = slice(ends[g - 1] if g else 0, ends[g])
            s = ordered[:, own_rows]
            self.curvature[g] += (s * curve[own_rows]) @ s.T
            self.weights[g] += np.linalg.solve(self.curvature[g], s @ error[own_rows])
        self.seen += np.bincount(gate, weight, gates)
        self.corrections += np.bincount(2 * place + bit, weight, self.corrections.size).reshape(-1, 2)

    def learn(self, spelled: Spelling, shared: np.ndarray, own: np.ndarray) -> None:
        """Predict the group's training tokens in turn, and learn from them.

        All bytes that follow one beginning are predicted together, as only their
        errors taken together tell whether a guess was right.
        """
        turn = np.flatnonzero(spelled.weight)
        turn = turn[np.argsort(spelled.beginning[turn])]
        for i in range(0, len(turn), BATCH):
            rows = turn[i : i + BATCH]
            for guess, gate, bit in self.guesses(spelled, rows, shared, own, 1):
                self.follow(guess, gate, bit, spelled.weight[rows])

    def costs(self, spelled: Spelling, shared: np.ndarray, own: np.ndarray) -> np.ndarray:
        """log10 of the probability of each beginning's last byte."""
        out = np.zeros(len(spelled.byte))
        for i in range(0, len(out), BATCH):
            rows = slice(i, i + BATCH)
            for guess, gate, bit in self.guesses(spelled, rows, shared, own, 0):
                out[rows] += self.cost(guess, gate, bit)
        return out

    def learned(self, before: np.ndarray) -> list[np.ndarray]:
        """What to sum over tasks: weights by how often they were used, that use, and the corrections since `before`."""
        return [self.weights * self.seen[:, None], self.seen, self.corrections - before]


def joint_mixer(first: np.ndarray, weights: np.ndarray, seen: np.ndarray, corrections: np.ndarray) -> Mixer:
    """One mixer from the sums of what several have learned; gates that none has used keep the first weights."""
    weights = np.where(seen[:, None] > 0, weights.reshape(first.shape) / np.maximum(seen, 1)[:, None], first)
    return Mixer(weights, corrections.reshape(-1, 2).astype(float))


ARRAYS = "part int, turn long, data binary"


def packed_arrays(arrays: list[np.ndarray], turn: int) -> pd.DataFrame:
    """A row for each array; `turn` numbers the tasks or groups that send some."""
    data = [pack(a.astype(np.float32).ravel()) for a in arrays]
    return pd.DataFrame({"part": np.arange(len(arrays), dtype=np.int32), "turn": turn, "data": data})


def add_arrays(part: int, data: pd.Series) -> bytes:
    return pack(sum(unpack(x, np.float32)[0].astype(float) for x in data).astype(np.float32))


def join_following(part: int, data: pd.Series) -> bytes:
    """One table of following words from several; parts before the third are plain sums."""
    if part < 3:
        return add_arrays(part, data)
    out = Following()
    for x in data:
        out.add(np.arange(FOLLOWING_SLOTS), *unpack(x, np.uint32, np.float32, np.float32))
    return out.packed()


def joined(rows: DataFrame, join: Callable[[int, pd.Series], bytes] = add_arrays) -> dict[int, bytes]:
    """Each part's data, joined in steps, so that no task receives them all."""

    def step(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "turn": [key[1]], "data": [join(key[0], pdf.sort_values("turn")["data"])]})

    for _ in range(SUM_STEPS):
        rows = rows.groupBy("part", F.expr(f"turn div {SUMMED}")).applyInPandas(step, ARRAYS)
    return {r.part: bytes(r.data) for r in rows.collect()}


def summed(found: dict[int, bytes], sizes: list[int]) -> list[np.ndarray]:
    """The first parts as arrays; zeros where there are none."""
    return [unpack(found[i], np.float32)[0] if i in found else np.zeros(n, np.float32) for i, n in enumerate(sizes)]


def mixer_sizes(first: np.ndarray) -> list[int]:
    return [first.size, len(first), 2 * STEPS * len(first)]


def word_scores(words: DataFrame) -> DataFrame:
    """word, `c`, `leads` and `score`, the log10 probability of each marked word's spelling.

    `words` is a stored table of `word` and its training count `n`. `c` is the word's
    training count in texts of all kinds, and `leads` marks one of its rows.
    """
    spark = words.sparkSession
    group = F.pmod(F.xxhash64(F.substring("word", 2, len(SHARED))), F.lit(parts(words.count(), GROUP_WORDS)))
    groups = words.groupBy(group)

    def spell(pdf: pd.DataFrame) -> Spelling:
        release_memory()
        spelled = Spelling([bytes(w) + b" " for w in pdf["word"]], pdf["n"].to_numpy())
        release_memory()
        return spelled

    def count(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return packed_arrays(list(spell(pdf).tables(SHARED, SHARED_SLOTS)), key[0])

    shared = spark.sparkContext.broadcast(np.stack(summed(joined(groups.applyInPandas(count, ARRAYS)), [2 * SHARED_SLOTS] * len(SHARED))))

    def learn(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        spelled, mixer = spell(pdf), Mixer()
        before = mixer.corrections.copy()
        mixer.learn(spelled, shared.value, spelled.tables(OWN, OWN_SLOTS))
        return packed_arrays(mixer.learned(before), key[0])

    mixer = joint_mixer(first_weights(), *summed(joined(groups.applyInPandas(learn, ARRAYS)), mixer_sizes(first_weights())))

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        spelled = spell(pdf)
        cost = mixer.costs(spelled, shared.value, spelled.tables(OWN, OWN_SLOTS))
        plain, different = pd.factorize(pdf["word"].str[1:])
        leads = np.zeros(len(pdf), bool)
        leads[np.unique(plain, return_index=True)[1]] = True
        c = np.bincount(plain, pdf["n"], len(different))[plain].astype(np.int64)
        return pdf[["word"]].assign(c=c, leads=leads, score=np.add.reduceat(cost[spelled.which], spelled.firsts))

    return groups.applyInPandas(score, "word binary, c long, leads boolean, score double")


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte of every document.

    The base score comes from smoothed shares of whole tokens, for comparison.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), in_training().alias("train"), text_bytes().alias("n_bytes"),
        F.col("text").cast("string").alias("text"),
    )
    first = foretold_weights()
    found = joined(rows.select("train", "text").mapInArrow(count_following, ARRAYS), join_following)
    tables = [Following(*unpack(found[i], np.uint32, np.float32, np.float32)) if i in found else Following() for i in (3, 4)]
    following = docs.sparkSession.sparkContext.broadcast((tables, joint_mixer(first, *summed(found, mixer_sizes(first)))))
    listed = materialize(
        rows.mapInArrow(
            lambda batches: list_words(batches, *following.value),
            "chunk long, doc_id long, train boolean, n_bytes long, foretold double, tokens binary, number int, word binary, n long",
        )
    )
    entries = listed.where("word is not null").select("chunk", "number", "word", "n")
    with materialized(entries.groupBy("word").agg(F.sum("n").alias("n"))) as words:
        scored = materialize(word_scores(words))
    total, different = scored.where("leads").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    # Scored words are distinct, so they spread evenly and need no sorting to be looked up.
    values = entries.join(scored.hint("shuffle_hash"), "word").select("chunk", "number", "c", "score")

    def add_up(texts: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        release_memory()
        c, score = np.zeros(len(held), np.int64), np.zeros(len(held))
        c[held["number"]], score[held["number"]] = held["c"], held["score"]
        base = np.log10((c + 0.5) / (total + 0.5 * (different + 1)))
        lists = [unpack(x, np.int32, np.int32, np.int32) for x in texts["tokens"]]
        lists = [(np.cumsum(numbers), *times) for numbers, *times in lists]
        out = [(t.sum(), t[c[n] > 0].sum(), base[n] @ t, score[n] @ (t - hits)) for n, t, hits in lists]
        n_tokens, n_known, base_score, model = zip(*out, strict=True) if out else ((),) * 4
        return pd.DataFrame({
            "doc_id": texts["doc_id"], "train": texts["train"], "n_bytes": texts["n_bytes"], "n_tokens": n_tokens,
            "n_known": n_known, "base_score": base_score, "score": texts["foretold"] + np.array(model, float) - np.log10(len(MARKS)),
        })

    # Ids travel as text, as pandas would turn those beside a null into floating point.
    texts = listed.where("word is null").select(
        F.col("chunk").alias("of"), F.col("doc_id").cast("string").alias("doc_id"), "train", "n_bytes", "foretold", "tokens"
    )
    out = texts.groupBy("of").cogroup(values.groupBy("chunk")).applyInPandas(
        add_up, "doc_id string, train boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double"
    )
    bits = -F.col("score") * float(np.log2(10)) / F.greatest(F.col("n_bytes"), F.lit(1))
    return out.select(
        F.col("doc_id").cast("long").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score", bits.alias("bits_per_byte"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base score of every document of the corpus."""
    return score_documents(table(spark, folder, "documents"))
