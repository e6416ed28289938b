"""The quality score on made-up texts it has not learnt from."""

from __future__ import annotations

import random

import pytest

from songlake.llm.queries import document_quality
from songlake.llm.quality_model import score_quality
from tests.llm.conftest import prose


def bad_text(seed: int) -> str:
    """Made-up junk: shouted words with symbols, or one phrase over and over."""
    text = prose(seed, random.Random(seed).randrange(20, 200))
    return " ".join(w.upper() + "!!" for w in text.split()) if seed % 2 else " ".join(text.split()[:4] * 30)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, bad_text(i) if i % 5 == 0 or i % 7 == 0 else prose(i, 5 + i), "size", None) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, score string").cache()


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_tells_bad_texts_it_has_not_seen(spark, texts):
    is_bad = {i: i % 5 == 0 or i % 7 == 0 for i in range(400)}
    labels = labels_of(spark, [(i, int(not is_bad[i]), None) for i in range(200)] + [(5000, 1, 0), (None, 0, 0), (3, None, 1), (4, 9, 1)])
    scores = {row["doc_id"]: row["score"] for row in score_quality(texts, labels).collect()}
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] < 0.3) == is_bad[i] for i in range(200, 400)]
    assert sum(right) >= 195


def test_one_class_or_none(spark, texts):
    some = texts.limit(3)
    assert {r["score"] for r in score_quality(some, labels_of(spark, [(i, 1, 0) for i in range(400)])).collect()} == {1.0}
    assert {r["score"] for r in score_quality(some, labels_of(spark, [])).collect()} == {0.5}


def test_odd_documents_have_a_score(spark, odd_docs, no_docs):
    labels = labels_of(spark, [(i, i % 2, 0) for i in range(15)])
    rows = score_quality(odd_docs.unionByName(odd_docs), labels).collect()
    assert len(rows) == 30 and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(no_docs, labels).count() == 0


def test_held_out_documents_of_the_lake(spark, lake):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{lake}/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, lake).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert rows and sum(r["predicted"] == labels[r["doc_id"]] for r in rows) >= 0.97 * len(rows)
