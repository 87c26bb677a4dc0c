"""Merkle manifests, periodic runs and approximate neighbours against plain versions."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import collision_search, merkle_manifest, periodic_runs

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long"


def joint(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, for each leaf, its siblings on the way up."""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 3
            siblings[leaf] += level[run:i] + level[i + 1 : run + 3]
            at[leaf] = i // 3
        level = [joint(level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], siblings


def plain_leaf(row, text):
    return joint("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text))


@pytest.fixture(params=[1, 8])
def height(request, monkeypatch):
    """Blocks of one level let small tables have many blocks above each other."""
    monkeypatch.setattr(merkle_manifest, "HEIGHT", request.param)


def test_manifest_equals_a_plain_tree(spark, height):
    sources = [None, "", "a", "b", "é"] + ["hot"] * 10
    rng = random.Random(1)
    rows = [(i, rng.choice(sources), rng.choice([None, "en"]), i, rng.choice([None, "", "one\ntwo", f"Ü {i}"]), "x", 1) for i in range(90)]
    rows += [(None, None, None, None, None, None, None), rows[7], rows[7], (7, "hot", "de", None, "other", None, 0)]
    received = F.replace("text", F.lit("\n"), F.lit(""))
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(3)
    found = merkle_manifest.audit(docs, received).collect()
    order = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r, r[4]))
    trees = {}
    for r in sorted(rows, key=order):
        trees.setdefault(r[1], []).append(r)
    roots = {s: plain_tree([plain_leaf(r, r[4]) for r in some]) for s, some in trees.items()}
    root, above = plain_tree([top for top, _ in roots.values()])
    want = []
    for (source, some), higher in zip(trees.items(), above, strict=True):
        for r, siblings in zip(some, roots[source][1], strict=True):
            same = (r[4] or "") == (r[4] or "").replace("\n", "")
            want.append((r[0], plain_leaf(r, r[4]), roots[source][0], root, joint(siblings + higher), same))
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found], key=key) == sorted(want, key=key)
    assert all((r.folded_root == root) == r.verified for r in found)
    assert merkle_manifest.audit(docs.limit(0), received).count() == 0


def test_addresses_fill_the_store_and_keep_subtrees_together():
    for levels in range(1, 7):
        at = [merkle_manifest.address(levels, d, np.arange(3**d)) for d in range(levels)]
        assert sorted(np.concatenate(at).tolist()) == list(range(merkle_manifest.nodes_in(levels)))
    assert merkle_manifest.address(4, 2, np.arange(3)).tolist() == [4, 8, 12]
    assert merkle_manifest.address(4, 3, np.arange(6)).tolist() == [5, 6, 7, 9, 10, 11]


def plain_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            if len(run) >= max(6, 4 * q) and not any(run[:-d] == run[d:] for d in range(1, q)):
                found.add((start, len(run), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK", 4)
    rng = random.Random(2)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "a b " * 9, "na " * 40 + "x", "x" * 5000]
    for _ in range(400):
        words = [rng.choice("abc") for _ in range(rng.randrange(30))]
        loop = [rng.choice("abcd") for _ in range(rng.randint(1, 5))] * rng.randint(2, 9)
        at = rng.randint(0, len(words))
        texts.append(rng.choice([" ", "\t\n"]).join(words[:at] + loop + words[at:]))
    rows = [(i % 350, t, "r", "c") for i, t in enumerate(texts)] + [(None, "b c " * 7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    want = []
    for i, text, *_ in rows:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        want.append((i, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, score string, block int"


def test_neighbours_agree_with_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(collision_search, "BLOCK_ROWS", 700)
    x = np.random.default_rng(4).normal(size=(3000, 32)).astype(np.float32)
    x[1000:1400] = x[50]  # copies: the smallest ids win
    x[2000] = 4 * x[100]
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [1.0, None] * 16), (5150, [float("inf")] * 32), (None, [1.0] * 32), (7, [9.0] * 32)]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + odd
    docs = spark.createDataFrame([(i, v, "s", 1) for i, v in rows], VECTORS)
    found = {}
    for r in collision_search.search(docs, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 3000, 50))
    for q, ranked in found.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        best = np.lexsort((np.arange(3000), -np.round(cosines, 12)))[:5].tolist()
        got = [ranked[i][0] for i in range(1, 6)]
        hits += len(set(best) & set(got))
        assert all(abs(ranked[i][1] - cosines[ranked[i][0]]) < 1e-12 for i in range(1, 6))
    assert hits >= 0.95 * 5 * len(found)
    assert [found[50][i][0] for i in range(1, 6)] == [1000, 1001, 1002, 1003, 1004]
    assert found[100][1][0] == 2000


def test_few_and_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    found = collision_search.search(few, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2, 0.0), (2, 1, -1.0)]
    assert collision_search.search(few.limit(0), F.lit(True)).count() == 0
