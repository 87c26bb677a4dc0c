"""Corpus operators against plain versions of what they compute, on small and odd rows."""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_pairs, components, context_mixing, divergence_rules, packing, rule_ensemble, sharding, simhash, suffix_dedup,
)
from shelfwise.llm.text import Texts, release_memory, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, bytes string, chunk int, shard string, n long"


def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: passages that return, nulls, blanks, long words and repeated ids."""
    rng = random.Random(5)
    words = ["the", "of", "it's", "Été", "x1", "###", "and", "漢字", "a", "dog,", "runs\n", "\t", "  "]
    passages = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(20)]
    texts = ["\n".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(80)]
    texts += [None, "", " \n ", "x" * 3000, texts[0], texts[0], texts[1] + "!"]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[5]), (3, texts[3])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", 1, "s", 2) for i, t in rows], SCHEMA).repartition(3).cache()


OPERATORS = {
    "divergence rules": divergence_rules.judge,
    "rule ensemble": lambda d: rule_ensemble.classify(d, d.sparkSession.createDataFrame([(1, 1), (2, 0), (2, None)], "doc_id long, quality int")),
    "shards": sharding.shard_documents,
    "near-duplicates": simhash.near_duplicates,
    "suffixes": suffix_dedup.remove_repeats,
    "encoding": lambda d: byte_pairs.encode_and_decode(d, ranks_file()),
    "context mixing": context_mixing.score_documents,
    "packing": lambda d: packing.pack(d, ranks_file()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_its_result_and_no_rows_have_none(docs, rows, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    with_null_id = docs.withColumn("doc_id", F.when(F.col("doc_id") != 7, F.col("doc_id")))
    found = OPERATORS[name](with_null_id).select("doc_id").collect()
    ids = Counter(None if i == 7 else i for i, _ in rows)
    assert set(r.doc_id for r in found) == set(ids)
    assert name == "packing" or Counter(r.doc_id for r in found) == ids


def test_suffixes_remove_what_smaller_documents_have(spark, rows):
    unique = dict(rows)
    texts = {i: (t or "").encode() for i, t in unique.items()}
    first = {}
    for i, b in texts.items():
        for p in range(len(b) - 49):
            first[b[p : p + 50]] = min(i, first.get(b[p : p + 50], i))
    found = suffix_dedup.remove_repeats(spark.createDataFrame(list(unique.items()), "doc_id long, text string").repartition(4))
    for row in found.collect():
        b = texts[row.doc_id]
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < row.doc_id:
                gone[p : p + 50] = b"\1" * 50
        assert row.kept == bytes(c for c, g in zip(b, gone) if not g)
        assert (row.n_removed, row.n_spans) == (sum(gone), len([s for s in bytes(gone).split(b"\0") if s]))


def test_encoding_equals_another_encoder_and_decodes_back(docs, rows):
    ranks = byte_pairs.read_ranks(ranks_file())
    other = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for i, text in rows:
        ids = other.encode_ordinary(text or "")
        want.append((i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert sorted(map(tuple, byte_pairs.encode_and_decode(docs, ranks_file()).collect())) == sorted(want)


def test_packing_places_every_piece_once_without_gaps(docs, rows):
    placed = packing.pack(docs, ranks_file(), 64).collect()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    coder = byte_pairs.encoder(ranks_file())
    ids = [[*coder.encode(Texts([t or ""]))[0].tolist(), 2] for _, t in rows]
    assert sum(r.length for r in placed) == sum(map(len, ids))
    assert len(by_sequence) <= 1.1 * sum(map(len, ids)) / 64 + 1
    last = next(r for r in placed if r.doc_id == 83 and r.start + r.length == len(ids[83]))
    assert last.ids_crc32 == zlib.crc32(np.array(ids[83][last.start :], "<u4").tobytes())


@pytest.mark.parametrize("crowd", [2, 4096])
def test_fingerprints_link_within_two_bits(spark, crowd):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}) for v in values for _ in range(3)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    group = {v: v for v in signed}
    for _ in signed:
        before = dict(group)
        for a in signed:
            group[a] = min(group[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
        if group == before:
            break
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), crowd)
    found = {r.node: r.root for r in simhash.components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == group


def test_a_fingerprint_has_the_bits_of_most_shingles():
    words = "One two  THREE four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(2)]
    assert simhash.shingle_hashes("One two  THREE four") == hashes
    assert simhash.majority(np.array(hashes, np.uint64)) & (2**64 - 1) == hashes[0] & hashes[1]


def test_statistics_of_a_small_text(spark):
    text = "a b c\na b c\n\nÉ# a b c"
    row = divergence_rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 11, 1, 1, 9)
    assert row.base_failed and not row.kept


def test_rules_learn_a_conjunction():
    x = np.random.default_rng(1).random((4000, len(rule_ensemble.FEATURES)))
    y = ((x[:, 0] > 0.5) & (x[:, 3] <= 0.7)).astype(float)
    model = rule_ensemble.fit(x[:3000], y[:3000])
    total = model.intercept + sum(w * rule_ensemble.holds(r, x[3000:]) for r, w in model.weights.items())
    assert ((total > 0) == (y[3000:] == 1)).mean() > 0.97
    assert len(model.weights) < 150


def test_shards_keep_equal_texts_together_and_balance(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(1, 900) if i % 9 else "same") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_documents(docs, 8).collect()
    size, slots = Counter(), {}
    for r in found:
        size[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(size.values()) - min(size.values()) <= 0.01 * max(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.text_crc32 == zlib.crc32(b"same")}) == 1


def test_differencing_in_blocks_balances_as_well(spark):
    groups = spark.range(2000).select(F.col("id").cast("string").cast("binary").alias("digest"), (F.col("id") % 97 + 1).alias("bytes"))
    placed = sharding.assign_groups(groups, 5, block_groups=50, blocks_at_once=4).join(groups, "digest")
    sums = [r.b for r in placed.groupBy("shard").agg(F.sum("bytes").alias("b")).collect()]
    assert len(sums) == 5 and max(sums) - min(sums) <= 2


@pytest.mark.parametrize("large", [[19_000], [9_000], [60_000], [15_000, 9_000, 9_000, 700]])
def test_blocks_fill_the_gaps_beside_large_groups(spark, large):
    sizes = [i % 97 + 1 for i in range(2000)] + large
    rows = [(str(i).encode(), n) for i, n in enumerate(sizes)]
    groups = spark.createDataFrame(rows, "digest binary, bytes long").cache()
    placed = sharding.assign_groups(groups, 5, block_groups=200, blocks_at_once=4).join(groups, "digest").collect()
    assert len(placed) == len(sizes)
    sums = Counter()
    for r in placed:
        sums[r.shard] += r.bytes
    if max(large) > sum(sizes) / 5:  # larger than a fair share: it fills a shard alone
        assert max(sums.values()) == max(large)
        sums.subtract({max(sums, key=sums.get): max(large)})
        sums = +sums
    assert max(sums.values()) <= 1.01 * min(sums.values())


def test_held_out_words_cost_less_than_by_share_alone(docs, spark):
    """Every token's probability is that of its bits, so all tokens together stay below one."""
    words = [b"0" + w for w in (b"", b"the", b"then", b"them", b"cat", b"cats", b"\xc3\xa9t\xc3\xa9")]
    table = spark.createDataFrame([(bytearray(w), 50 // (i + 1)) for i, w in enumerate(words)], "word binary, n long")
    total = sum(10**r.score for r in context_mixing.word_scores(table).collect())
    assert 0.5 < total <= 1
    scored = context_mixing.score_documents(docs).collect()
    assert all(r.score < 0 and r.base_score < 0 and 0 <= r.n_known <= r.n_tokens for r in scored)
    assert {r.train_tokens for r in scored} == {sum(r.n_tokens for r in scored if not r.held_out)}


def test_the_word_that_most_often_follows_is_foretold():
    """Counts of following words are the same whether texts are counted together or apart."""
    texts = [["a b a b a c", "b a c"], ["a b a", ""]]
    common = context_mixing.common_hashes()
    together, apart = [[context_mixing.Following(), context_mixing.Following()] for _ in range(2)]
    for held, tables in ((sum(texts, []), together), *((t, apart) for t in texts)):
        tokens = context_mixing.Tokens(Texts(held), common)
        for t, slots in zip(tables, tokens.slots, strict=True):
            t.count(slots, tokens.short)
    assert all(one.seen.sum() == 16 and (one.seen == other.seen).all() for one, other in zip(together, apart, strict=True))
    tokens = context_mixing.Tokens(Texts(["a b"]), common)
    rows, _, _, came = context_mixing.foretold(tokens, together, np.arange(3), 0)
    assert rows.tolist() == [0, 1, 2] and came.tolist() == [1, 1, 0]  # most start with a, then comes b, then a


def test_a_text_in_order_scores_above_its_words_shuffled(spark):
    """The sentences are made up for the test."""
    rng = random.Random(6)
    sentence = "every green lamp stands beside seven quiet wooden desks".split()
    texts = [" ".join(sentence[rng.randrange(5) :]) for _ in range(300)]
    shuffled = [" ".join(rng.sample(sentence, len(sentence))) for _ in range(20)]
    rows = list(enumerate([*texts, " ".join(sentence), *shuffled]))
    found = {r.doc_id: r for r in context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    fluent = found[len(texts)]
    others = [found[i] for i in range(len(texts) + 1, len(rows)) if rows[i][1] != " ".join(sentence)]
    assert all(abs(r.base_score - fluent.base_score) < 1e-9 for r in others)
    assert all(r.score < fluent.score - 1 for r in others)


def opposite_texts():
    """Two made-up texts of 1,024 letters whose sums of letters times powers agree modulo 2**64."""
    text = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return text, text.translate(str.maketrans("ab", "ba"))


def test_texts_with_equal_sums_are_told_apart(spark):
    one, other = opposite_texts()
    ranks = byte_pairs.read_ranks(ranks_file())
    plain = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_pairs.encoder(ranks_file())
    ids, bounds = coder.encode(Texts([one, other, one]))
    assert ids[: bounds[1]].tolist() == ids[bounds[2] :].tolist() == plain.encode_ordinary(one)
    assert ids[bounds[1] : bounds[2]].tolist() == plain.encode_ordinary(other)
    docs = spark.createDataFrame([(1, f"{one}\n{other}"), (2, f"{one}\n{one}")], "doc_id long, text string")
    assert {r.doc_id: r.n_dup_lines for r in divergence_rules.judge(docs).collect()} == {1: 0, 2: 1}


def test_long_words_are_encoded_like_short_ones():
    rng = random.Random(9)
    ranks = byte_pairs.read_ranks(ranks_file())
    plain = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_pairs.Vocabulary(ranks)
    for n in (2, 3, 100, 5000):
        word = "".join(rng.choices("aeinrstth", k=n))
        assert vocabulary._merge_long(word.encode()).tolist() == plain.encode_ordinary(word)


def test_a_long_chain_is_one_component(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, put=components.materialize: written.append(1) or put(df))
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.components(chain).collect()
    assert len(found) == 1001 and {r.root for r in found} == {0}
    assert len(written) <= 15


def test_slices_read_texts_one_by_one():
    read = []

    def column():
        for value in pa.array(["six in", "length", None, "short"]):
            read.append(value)
            yield value

    found = slices(column(), limit=6)
    assert next(found).joined == "six in"
    assert len(read) == 2
    assert [len(texts) for texts in found] == [2, 1]


def test_memory_of_freed_arrays_goes_back_to_the_system():
    held = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    arrays = [np.ones(8000) for _ in range(2000)]  # small enough to come from the heap
    last, before = arrays[-1], held()
    del arrays
    release_memory()
    assert before - held() > 100e6
    assert last.sum() == 8000


def test_spelled_words_are_counted_one_bit_at_a_time():
    words = [b"0%06d " % i for i in range(50_000)]
    spelled = context_mixing.Spelling(words, np.ones(len(words), np.int64))
    tracemalloc.start()
    counts = spelled.tables(range(2), 1 << 10)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 * len(spelled.byte)
    assert counts.sum() == 2 * 8 * 7 * len(words)
