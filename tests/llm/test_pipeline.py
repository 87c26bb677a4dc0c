"""Each stage of the corpus pipeline on small, made-up documents with odd columns."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, _key string, seen timestamp, row int, kept binary"
MOMENT = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
STAGES = dict(corpus_pipeline.STAGES)
WORDS = "the of and to in a is that for it was on are as with they be at one have this from by hot word but what some we can out other".split()


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, len(t or ""), f"k{i}", MOMENT, i, b"\xff") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def others(df):
    return {(r.doc_id, r["_key"], r.seen, r.row, bytes(r.kept)) for r in df.collect()}


@pytest.fixture
def folder(spark, tmp_path):
    """Labels made up for the test: odd documents are good ones."""
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_carry_other_columns_unchanged(spark, folder, name):
    texts = [(i, prose(i)) for i in range(60)] + [(60, None), (61, ""), (None, prose(3)), (5, prose(5))]
    docs = documents(spark, texts)
    out = STAGES[name](spark, docs, folder)
    assert out.columns == docs.columns and others(out) <= others(docs)
    empty = STAGES[name](spark, docs.limit(0), folder)
    assert empty.count() == 0 and empty.columns == docs.columns


def test_rules_reject_short_texts(spark, folder):
    out = STAGES["quality rules"](spark, documents(spark, [(1, prose(1)), (2, "too short"), (3, "again " * 90), (4, None)]), folder)
    assert {r.doc_id for r in out.collect()} == {1}


def test_classifier_keeps_what_the_labels_call_good(spark, folder):
    texts = [(i, prose(i) if i % 2 else "#$% " + "BUY NOW! " * 40) for i in range(200)]
    out = STAGES["quality classifier"](spark, documents(spark, texts), folder)
    assert {r.doc_id for r in out.collect()} == set(range(1, 200, 2))


def test_one_document_of_each_group_stays(spark, folder):
    copy = prose(9, 400)
    texts = [(3, copy), (2, copy + "!"), (7, copy), (4, prose(4))]
    assert {r.doc_id for r in STAGES["near-duplicates"](spark, documents(spark, texts), folder).collect()} == {2, 4}


def test_repeated_passages_are_cut_from_later_documents(spark, folder):
    shared = prose(1, 30)
    out = STAGES["repeated passages"](spark, documents(spark, [(1, shared + " é one"), (2, "zwei é " + shared), (3, "none")]), folder)
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[1].text == shared + " é one" and rows[3].text == "none"
    assert rows[2].text == "zwei é " and rows[2].n_chars == 7  # the blank before the passage is not shared


def test_packing_places_all_documents(spark, folder):
    out = STAGES["packing"](spark, documents(spark, [(1, prose(1)), (2, None), (3, "")]), folder)
    assert {r.doc_id for r in out.collect()} == {1, 2, 3}
    assert STAGES["packing"](spark, documents(spark, [(1, "a")]).limit(0), folder).count() == 0
