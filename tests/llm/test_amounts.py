"""Source mix, packing and the pipeline: budgets, sequences and the effect of every stage."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from songlake.llm import mixing, packing
from tests.llm.conftest import odd_texts, prose

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def brute_targets(sizes: dict, share=1.5, most=2.0) -> dict:
    """Share by weight; whoever is above its cap stops there, and the excess is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[f] for f in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 7)
    rows = [(i, prose(i, i % 50), ["a", "b", "b", "B", None, "é"][i % 6]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    source, sizes, taken = {r[0]: r[2] for r in rows}, {}, {}
    for row in found:
        s = source[row["doc_id"]]
        sizes[s], taken[s] = sizes.get(s, 0) + row["size"], taken.get(s, 0) + row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    targets = brute_targets(sizes)
    for row in found:
        assert row["target"] == pytest.approx(targets[source[row["doc_id"]]])
        assert row["source_size"] == sizes[source[row["doc_id"]]]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).count() == len(odd_texts())
    assert mixing.mix_sources(no_docs).count() == 0


def test_word_ids_equal_the_tokenizer():
    tokenizer, words = Tokenizer.from_file(VOCABULARY), packing.WordIds(VOCABULARY)
    for text in [*(t or "" for t in odd_texts()), "Don't STOP, É. a.,b x<|ENDOFTEXT|> <|endoftext|> ß́ \x1c 12,5 \xa0c"]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of_text(text.encode()), "<u4").tolist() == expected


def test_sequences_hold_every_piece_without_gaps(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_ROWS", 2)
    rows = packing.pack(odd_docs, VOCABULARY, sequence=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts: dict[int, bytes] = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(texts.get(row["doc_id"], b"")) // 4
        texts[row["doc_id"]] = texts.get(row["doc_id"], b"") + bytes(row["ids"])
    for i, text in enumerate(odd_texts()):
        assert np.frombuffer(texts[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 64
    assert packing.pack(no_docs, VOCABULARY).count() == 0


def test_fillings_waste_little():
    rng = np.random.default_rng(3)
    counts = np.bincount(rng.integers(1, 200, 3000), minlength=257)
    counts[256] = 4
    found = packing.patterns(counts, 256)
    used = np.zeros(257, np.int64)
    for times, lengths in found:
        assert sum(lengths) <= 256
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    least = -(-int((counts * np.arange(257)).sum()) // 256)
    assert sum(times for times, _ in found) <= 1.01 * least


def test_frequent_lengths_fill_sequences_exactly():
    counts = np.zeros(2049, np.int64)
    counts[[1068, 310, 180]] = 300, 600, 600
    assert packing.patterns(counts, 2048) == [(300, [1068, 310, 310, 180, 180])]


def test_no_filling_wastes_less():
    rng = np.random.default_rng(5)
    for _ in range(200):
        counts = np.bincount(rng.integers(5, 40, 8), minlength=101)
        pieces = np.repeat(np.arange(101), counts)
        sums = {0}
        for size in pieces.tolist():
            sums |= {n + size for n in sums if n + size <= 100}
        found = packing.fill(100, counts)
        assert sum(found) == max(sums)
        assert (np.bincount(found, minlength=101) <= counts).all()


def test_mixed_documents_are_whole(spark):
    import corpus_pipeline

    # The budget of source c ends within a document.
    texts = {i: prose(i, 101) for i in range(15)}
    docs = spark.createDataFrame([(i, t, "abc"[i % 3]) for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = {r["doc_id"]: r["text"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()}
    assert {i: t for i, t in mixed.items() if i < 15} == {i: texts[i] for i in mixed if i < 15}
    assert sum(i % 3 == 2 for i in mixed) == 4


def test_pipeline_stages_take_effect(spark, odd_docs):
    import corpus_pipeline

    docs, left = odd_docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    language, exact, near, mixed = left
    texts = odd_texts()
    assert set(language) == {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    assert 5 in exact and 6 not in exact and 7 in exact
    assert 7 not in near and 5 in near
    assert sum(len((t or "").split()) for t in mixed.values()) == pytest.approx(1.5 * sum(len(t.split()) for t in near.values()), rel=0.01)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(mixed)
